"""Test PPM scores against a reference model with explicit context backoff and symbol exclusion."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, median

from tests.building import values
from tests.comparing import assert_same_table
from tests.llm.texts import (
    by_text,
    documents,
    ascii_lower,
    make_edge_case_rows,
    prose,
    run_sql,
    split_words,
)
from wardlake.llm import queries
from wardlake.llm.ppm import score_documents


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = sum(n for s, n in counts.items() if s not in excluded) + len(
                    counts
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cadabra"], 2)
    for context in (b"ab", b"za", b"zz"):
        assert sum(model.probability(context, s) for s in range(256)) == pytest.approx(
            1
        )


@pytest.mark.parametrize("order, head_keys", [(4, 1 << 20), (2, 40), (0, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, order, head_keys):
    rng = Random(1)
    rows = [
        (n, prose(rng, rng.randrange(40)).title()) for n in range(40)
    ] + make_edge_case_rows(9002)
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    model = ReferencePpm(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )

    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        freqs = [counts[token] for token in [*split_words(text), None]]
        baseline = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1)) for n in freqs
        )
        num_in_vocab = sum(map(bool, freqs))
        expected.append(
            (
                doc_id,
                is_held_out,
                len(freqs),
                num_in_vocab,
                counts.total(),
                baseline,
                model.score(text),
            )
        )
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 == 0, order, head_keys
    )
    actual = sorted(values(scored_df.drop("bits_per_byte")), key=by_text)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=by_text)]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        documents(spark, [(1, "abc"), (2, None)]), lit(True), order=1
    )
    assert values(scored_df, "bits_per_byte") == pytest.approx([8, 8])


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), lit(False), order=1).count() == 0


def test_ppm_scores_query_unigram_baseline_matches_sql_definition(spark, sample_dir):
    expected = run_sql("unigram_scores", sample_dir)
    scored_df = queries.ppm_scores(spark, sample_dir)
    assert_same_table(scored_df.select(expected.column_names), expected)
    assert scored_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3
