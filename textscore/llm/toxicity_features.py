"""Dense features for toxicity scoring, and term extraction for building the lexicon."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textscore.llm.words import Words, distinct

# A term's grade is the number of these thresholds that its toxic-to-clean likelihood ratio meets or exceeds.
GRADE_RATIOS = (4, 8, 16, 32, 64, 128, 256, 512)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine deiner deinen ihr euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[013457]\pL{3}|\pL{3}[013457]$|^(\pL[._-]){2,}\pL$"
)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_STEM_LENGTH = 5
_CONTEXT_WINDOW = 4


def _terms(vocabulary: pa.Array) -> tuple[list[pa.Array], pa.Array]:
    """Return each word's normalised form and stem (which ends in a space), plus a mask of obfuscated words."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        trimmed.filter(is_obfuscated), r"[._-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalised = pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated)
    return [
        normalised,
        pc.utf8_rpad(
            pc.utf8_slice_codeunits(normalised, 0, _STEM_LENGTH), _STEM_LENGTH + 1
        ),
    ], is_obfuscated


def count_terms(
    texts: pa.Array, classes: np.ndarray, n_classes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and stems in ``texts`` and their document frequencies per class."""
    words, terms, counts = Words.of(texts), [], []
    for word_forms in _terms(words.vocabulary)[0]:
        encoded = word_forms.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)[words.codes]
        codes, row_indices = np.divmod(
            distinct(codes * len(texts) + words.rows), len(texts)
        )
        terms.append(encoded.dictionary)
        counts.append(
            np.bincount(
                codes * n_classes + classes[row_indices],
                minlength=len(encoded.dictionary) * n_classes,
            )
        )
    return pa.concat_arrays(terms), np.concatenate(counts).reshape(-1, n_classes)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their toxicity grades."""

    terms: pa.Array
    grades: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text. A text with no words gets all zeros."""
        words = Words.of(texts)
        terms, is_obfuscated = _terms(words.vocabulary)
        n_words = words.count()

        def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
            return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return words.count(mask) / np.maximum(n_words, 1)

        term_indices = (
            pc.index_in(pa.concat_arrays(terms), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        grades = np.append(self.grades, np.int8(0))[term_indices].reshape(
            len(terms), -1
        )[:, words.codes]
        grade_masks = [
            term_grades > grade
            for term_grades in grades
            for grade in range(len(GRADE_RATIOS))
        ]
        is_second_person = expand_to_words(
            pc.is_in(terms[0], pa.array(SECOND_PERSON_PRONOUNS))
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(words.vocabulary), pc.greater(pc.utf8_length(terms[0]), 1)
        )
        n_punctuation = expand_to_words(
            pc.subtract(pc.utf8_length(words.vocabulary), pc.utf8_length(terms[0]))
        )
        columns = [
            np.log1p(n_words),
            *map(word_fraction, grade_masks),
            *map(words.count, grade_masks),
            word_fraction(is_second_person),
            word_fraction(
                (grades.max(axis=0) > 0) & _is_near(is_second_person, words.rows)
            ),
            word_fraction(expand_to_words(is_all_caps)),
            word_fraction(n_punctuation > 0),
            word_fraction(n_punctuation > 1),
            word_fraction(expand_to_words(pc.ends_with(words.vocabulary, "!"))),
            word_fraction(expand_to_words(is_obfuscated)),
        ]
        return np.column_stack(columns)


def _is_near(is_target: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``_CONTEXT_WINDOW`` positions of a target word in the same text."""
    target_positions = np.flatnonzero(is_target)
    is_near = np.zeros(len(row_indices), bool)
    windows = np.clip(
        target_positions[:, None] + np.arange(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1),
        0,
        len(row_indices) - 1,
    )
    is_near[windows[row_indices[windows] == row_indices[target_positions, None]]] = True
    return is_near
