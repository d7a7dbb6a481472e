"""Tests for text cleaning, tokenization and term extraction. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tests import brute_force
from textscore.functions.text import clean_text, extract_tags, tokenize
from textscore.operators.frames import create_small_df
from textscore.operators.term_lookup import with_features
from textscore.operators.terms import Analyzer, term_counts, term_totals, with_letters
from textscore.operators.vocabulary import fit_idf, fit_vocabulary
from textscore.sources.dataset import Dataset

TEXT_FRAGMENTS = [
    "a",
    "B",
    "not",
    "the",
    "http",
    "HTTP://",
    "@",
    "_",
    "7",
    "-",
    " ",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
]
NON_ASCII_LETTERS = ["\xe9", "\u0130", "\u212a"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + NON_ASCII_LETTERS), max_size=12).map(
        "".join
    ),
    min_size=60,
)


def create_texts_df(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "id int, text string")


def test_cleans_tokenizes_and_removes_stop_words(spark):
    cases = [
        (
            "@ana LOVED it!! https://x.example/a",
            " loved it ",
            ["", "loved", "it"],
            ["", "loved"],
        ),
        ("Not good", "not good", ["not", "good"], ["good"]),
        ("Don't buy", "dont buy", ["dont", "buy"], ["dont", "buy"]),
        ("well-made 10/10", "wellmade ", ["wellmade"], ["wellmade"]),
        (
            "mail bo@site.example",
            "mail boexample",
            ["mail", "boexample"],
            ["mail", "boexample"],
        ),
        (
            "Caf\xe9\tbien\n\nfait",
            "caf bien fait",
            ["caf", "bien", "fait"],
            ["caf", "bien", "fait"],
        ),
        ("123", "", [""], [""]),
        ("1 2", " ", [], []),
        ("it is", "it is", ["it", "is"], []),
        (None, None, [], []),
    ]
    analyzed_df = Analyzer.of().analyze(
        create_texts_df(spark, [case[0] for case in cases])
    )
    rows = analyzed_df.select(
        "text", clean_text("text"), tokenize(clean_text("text")), "terms"
    ).collect()
    assert list(map(tuple, rows)) == cases


@pytest.mark.parametrize("word_pairs", [False, True])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_spark_and_arrow_terms_match_python_reference(spark, word_pairs, texts):
    analyzer = Analyzer(frozenset({"the"}), word_pairs)
    expected = [brute_force.terms(text, {"the"}, word_pairs) for text in [*texts, None]]
    vocabulary = sorted({"unseen"}.union(*expected))
    analyzed_df = analyzer.analyze(create_texts_df(spark, [*texts, None]))
    rows = with_features(
        analyzed_df,
        pa.table({"term": vocabulary, "idf": [1.0] * len(vocabulary)}),
        analyzer,
    ).collect()
    assert [row.terms for row in rows] == expected
    actual_counts = [
        {
            vocabulary[index]: n
            for index, n in zip(row.features.indices, row.features.values)
        }
        for row in rows
    ]
    assert actual_counts == list(map(Counter, expected))


def test_terms_are_counted_per_row_and_in_total(spark):
    analyzed_df = Analyzer.of([]).analyze(
        create_texts_df(spark, ["b a b b", " a", None, " "])
    )
    assert sorted(term_counts(analyzed_df, "id").collect()) == [
        (0, "a", 1),
        (0, "b", 3),
        (1, "", 1),
        (1, "a", 1),
    ]
    assert sorted(term_totals(analyzed_df).collect()) == [
        ("", 1, 1),
        ("a", 2, 2),
        ("b", 3, 1),
    ]


def test_stop_words_cannot_inject_sql(spark):
    analyzed_df = Analyzer.of(["a", "') OR ('x", "\\"]).analyze(
        create_texts_df(spark, ["a x"])
    )
    assert analyzed_df.first().terms == ["x"]


def test_extract_tags_deduplicates_and_ignores_email_addresses(spark):
    tags = (
        create_texts_df(spark, ["#Deal #deal#more (@Ana_1) bo@site.example # @"])
        .select(extract_tags("text"))
        .first()[0]
    )
    assert tags == ["#deal", "@ana_1"]


def test_tfidf_features_match_mllib(spark, tiny_dir):
    posts_df = (
        Dataset(spark, tiny_dir).table("training_posts").filter("text IS NOT NULL")
    )
    cleaned_df = posts_df.withColumn("cleaned", clean_text("text"))
    tokens_df = Tokenizer(inputCol="cleaned", outputCol="tokens").transform(cleaned_df)
    words_df = StopWordsRemover(inputCol="tokens", outputCol="words").transform(
        tokens_df
    )
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts", minDF=5).fit(
        words_df
    )
    counts_df = vectorizer.transform(words_df)
    expected_df = (
        IDF(inputCol="counts", outputCol="expected").fit(counts_df).transform(counts_df)
    )

    analyzer = Analyzer.of()
    idf = dict(
        fit_idf(fit_vocabulary(analyzer.analyze(posts_df)), posts_df.count())
        .select("term", "idf")
        .collect()
    )
    assert set(idf) == set(vectorizer.vocabulary)
    vocabulary = pa.table(
        {
            "term": vectorizer.vocabulary,
            "idf": [idf[term] for term in vectorizer.vocabulary],
        }
    )
    for row in with_features(with_letters(expected_df), vocabulary, analyzer).collect():
        assert row.features.toArray() == pytest.approx(row.expected.toArray())


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_vocabulary_breaks_ties_by_term_regardless_of_partitioning(spark, n_partitions):
    texts_df = create_texts_df(
        spark, ["z y x w rare rare rare rare", "w x y z z", "x y w z"]
    ).repartition(n_partitions)
    vocabulary_df = fit_vocabulary(
        Analyzer.of([]).analyze(texts_df), size=3, min_df=2
    ).orderBy(F.col("term_index"))
    assert vocabulary_df.collect() == [("z", 0, 4, 3), ("w", 1, 3, 3), ("x", 2, 3, 3)]
