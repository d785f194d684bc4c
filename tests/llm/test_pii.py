"""Test PII patterns, the BiLSTM-CRF tagger and their combined output. All PII here is synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.texts import documents, make_edge_case_rows, prose
from wardlake.llm import corpus, queries
from wardlake.llm.lstm_crf import BiLstmCrf
from wardlake.llm.pii import SPANS_TYPE, find_pii, tag_spans, train_tagger
from wardlake.llm.pii_patterns import KINDS, Span, pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é@.+- (0",
    "255",
    "256",
    "1.2",
    "b.c",
    "555 0100",
    "4111111111111111",
    "😀",
]


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(c) for c in candidate if c.isdigit()]
        luhn = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_linear_scan_matches_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_handles_long_runs_and_adjacent_addresses():
    assert pattern_spans("7" * 300_000 + " " + "a" * 300_000 + "@") == []
    for text in ("a@b.c_d@e.f", "@b.c@d.e", "a@b@c.d", "1.2.3.999.1.2.3.4"):
        assert pattern_spans(text) == find_reference_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    model = BiLstmCrf(symbols=4, tags=3, embedding=2, hidden=3)
    model.parameters = {
        name: param + rng.normal(0, 0.3, param.shape)
        for name, param in model.parameters.items()
    }
    batch = rng.integers(0, 4, (6, 5)), rng.integers(0, 3, (6, 5))
    loss, gradients = model.gradients(*batch, margin_weight=0)
    for name, param in model.parameters.items():
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            numerical_grad = (model.gradients(*batch, margin_weight=0)[0] - loss) / 1e-7
            param[index] -= 1e-7
            assert gradients[name][index] == pytest.approx(numerical_grad, abs=1e-4)


@pytest.mark.parametrize("seed", range(20))
def test_segmented_decoding_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = BiLstmCrf(symbols=4, tags=3)
    transitions = model.parameters["transitions"] = rng.normal(0, 1, (3, 3))
    emissions = rng.normal(0, 1.5, (3, 7))
    emissions[0] += rng.choice([0, 4, 20], 7)

    def score_path(path):
        return (
            emissions[path, range(7)].sum() + transitions[(0, *path), (*path, 0)].sum()
        )

    assert tuple(model.best_tags(emissions)) == max(
        product(range(3), repeat=7), key=score_path
    )


def generate_fake_pii(kind, rng):
    def generate_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    return {
        "email": f"{prose(rng, 1)}.{generate_digits(2)}@{prose(rng, 1)}.example",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": generate_digits(16),
        "phone": f"+1 ({generate_digits(3)}) 555-{generate_digits(4)}",
    }[kind]


def make_labelled_example(rng, kind, prefix_words):
    prefix = f"{prose(rng, prefix_words)} "
    pii = generate_fake_pii(kind, rng)
    return f"{prefix}{pii} {prose(rng, 20)}.", [
        Span(kind, len(prefix), len(prefix + pii))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(16)
    rows = [(n, *make_labelled_example(rng, KINDS[n % 4], 20)) for n in range(400)]
    rows += [(n, f"{prose(rng, 9)}, {n}. {prose(rng, 9)} é", []) for n in range(200)]
    rows += [(*row, None) for row in make_edge_case_rows()]
    rows += [(1, "ab", [Span("ip", 5, 9), Span("ip", None, 1)])]
    return train_tagger(documents(spark, rows, f"marked {SPANS_TYPE}"), labels="marked")


def test_detects_held_out_spans_across_window_boundaries(tagger):
    rng = Random(17)
    texts, spans = zip(
        *(make_labelled_example(rng, KINDS[n % 4], 60 + n // 8) for n in range(200))
    )
    predicted = tag_spans(tagger, pa.array(texts))
    assert any(span.start < 384 < span.end for [span] in spans)
    assert (
        np.mean([predicted.get(i) == expected for i, expected in enumerate(spans)])
        > 0.95
    )


def test_tagger_detects_alternate_formats_and_preserves_pattern_spans(spark, tagger):
    pii_values = [
        "ka@mi.example",
        "(415) 555-0134",
        "4111.1111.1111.1111",
        "10[.]0[.]3[.]12",
    ]
    text = f"😀 {prose(Random(18), 30_000)} " + " kato mire suno bali ".join(pii_values)
    [row] = find_pii(documents(spark, [(1, text)]), tagger).collect()
    assert [text[span.start : span.end] for span in row.pattern_spans] == pii_values[:1]
    assert [text[span.start : span.end] for span in row.spans] == pii_values


def test_ignores_card_like_numbers_that_fail_luhn_check(spark, tagger):
    # Synthetic order numbers that differ from a valid card number by one digit.
    texts = [
        f"kato mire {number} suno"
        for number in ("4111111111111112", "4111.1111.1111.1112")
    ]
    assert [span.kind for [span] in tag_spans(tagger, pa.array(texts)).values()] == [
        "card"
    ] * 2
    actual = find_pii(documents(spark, list(enumerate(texts))), tagger).collect()
    assert [row.spans for row in actual] == [[], []]


def test_edge_case_rows_and_empty_input_have_no_spans(spark, tagger):
    assert (
        train_tagger(documents(spark, []))
        is train_tagger(documents(spark, make_edge_case_rows()))
        is None
    )
    for model in (tagger, None):
        actual = find_pii(documents(spark, make_edge_case_rows()), model).collect()
        assert [row.spans for row in actual] == [[]] * len(make_edge_case_rows())
    assert find_pii(documents(spark, []), tagger).count() == 0


def test_personal_data_query_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = values(corpus.table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = values(queries.personal_data(spark, sample_dir))
    for (doc_id, text), (*summary, all_spans) in zip(texts, actual, strict=True):
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        counts = [sum(span.startswith(kind) for span in expected) for kind in KINDS]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        ]
        assert set(expected) <= set(all_spans.split(","))
