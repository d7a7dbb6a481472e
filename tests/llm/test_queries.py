"""Test queries on the sample tables against SQL, Python reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.llm.test_repeats import brute_force_remove_repeats
from textscore.llm import queries, queries_sql
from textscore.llm.cli import main


def read_rows_by_id(data_dir: str, table: str, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in brute_force.read_table(data_dir, table)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.similar_embeddings, queries_sql.EXACT_NEIGHBOURS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.fingerprint_likeness, queries_sql.EDITED_TEXT_DIGESTS),
    ],
    ids=["neighbours", "near duplicates", "edits"],
)
def test_query_matches_reference_sql(spark, tiny_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert_same_rows(
            query(spark, tiny_dir).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_repeated_passages(spark, tiny_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_id(tiny_dir, "documents").items()
    }
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_remove_repeats(
            texts, 200
        )
    ]
    assert sorted(queries.repeated_passages(spark, tiny_dir).collect()) == expected


def test_page_articles_via_cli(spark, sample_dir, tmp_path):
    expected = []
    for page in brute_force.read_table(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    main(
        queries.QUERIES,
        ["page_articles", "--data", sample_dir, "--output", f"{tmp_path}/articles"],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/articles").collect(), expected)


def test_toxicity_f1_on_held_out_documents(spark, sample_dir):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    labels = read_rows_by_id(sample_dir, "labels")
    assert len(rows) == len(read_rows_by_id(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= 0.75


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    rows = queries.document_languages(spark, sample_dir).collect()
    docs = read_rows_by_id(sample_dir, "documents")
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(docs) and sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_secret_findings(spark, sample_dir):
    pattern = re.compile(r'AKIA[A-Z0-9]{16}|(?i:password=|token = ")')
    expected = {
        doc_id
        for doc_id, row in read_rows_by_id(sample_dir, "documents").items()
        if pattern.search(row["text"])
    }
    assert {
        row.doc_id
        for row in queries.secret_findings(spark, sample_dir).collect()
        if row.is_secret
    } == expected


def test_source_mixture(spark, sample_dir):
    mixture = queries.source_mixture(spark, sample_dir).toPandas()
    weights = mixture.n_tokens.groupby(mixture.lang).sum() ** 0.5
    expected_tokens = (
        (mixture.n_tokens * mixture.probability).groupby(mixture.lang).sum()
    )
    assert [*expected_tokens] == pytest.approx(
        [*(weights / weights.sum() * mixture.n_tokens.sum() / 2)], rel=0.01
    )
