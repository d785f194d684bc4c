"""Web page language identification by Bayesian fusion of text, declared language and URL.

    P(language | page) ∝ P(text | language) · P(declared | language) · P(language | URL)

The text model is naive Bayes over hashed byte trigrams. The other two factors are estimated
from the crawl itself by aggregating the text-only posteriors of its pages. The URL prior is
smoothed hierarchically: crawl, domain suffix, domain, host. To avoid double counting, each level
excludes the one below it, and the host excludes the page itself. Long texts dominate the
posterior, while short or empty texts rely on the other factors.
"""

from __future__ import annotations

import html
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wardlake.llm.batches import (
    Columns,
    list_array,
    map_batches,
    map_texts,
    pieces,
    sanitize_text,
)
from wardlake.llm.words import normalize_letters, segment_sums
from wardlake.operators.joins import lookup_join
from wardlake.sources.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_GRAM_BYTES = 3
# Trigrams whose middle byte is not a letter map to bucket 0, which is ignored.
_NO_EVIDENCE = 0

_LANGUAGE_CODE_PATTERN = r"(?i)^\s*([a-z]{2,3})(?![a-z])"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?\s)?(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?([\w-]+)""",
)
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|nav|footer)[\s>].*?(?:</\1\s*>|\z)"
    r"|[!/?a-z][^<>]*>)"
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed trigrams, stored as ``log_probabilities[language, bucket]``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, language) matrix of log-likelihoods and each text's trigram count.

        Sums are divided by three because each byte appears in three trigrams.
        """
        buckets, offsets = _trigram_buckets(texts)
        sums = [
            segment_sums(row.take(buckets), offsets) for row in self.log_probabilities
        ]
        n_grams = segment_sums((buckets != _NO_EVIDENCE).astype(np.int32), offsets)
        return np.stack(sums, axis=1) / _GRAM_BYTES, n_grams


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each byte, and the per-text offsets."""
    data, offsets = normalize_letters(texts)
    padded = np.pad(data, 1, constant_values=ord(" ")).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return (buckets * (data != ord(" "))).astype(np.intp), offsets


def _extract_language_code(tag: Column | str) -> Column:
    return nullif(lower(regexp_extract(tag, _LANGUAGE_CODE_PATTERN, 1)), lit(""))


def train_text_model(docs: DataFrame, smoothing: float = 0.5) -> TextModel:
    """Train a trigram model on the full ``text`` of each row, labelled by ``lang``.

    Only the label's leading ISO 639 code is used (``en`` for ``en-GB``), which bounds the model
    size. Rows without a code are skipped. If no row has one, the only language is ``und``.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in pieces(batch):
                labels = chunk["lang"].dictionary_encode()
                for i, language in enumerate(labels.dictionary.to_pylist()):
                    texts = chunk["text"].filter(labels.indices.to_numpy() == i)
                    histogram = np.bincount(
                        _trigram_buckets(texts)[0], minlength=1 << _BUCKET_BITS
                    )
                    counts[language] = counts.get(language, 0) + histogram
        for language, histogram in counts.items():
            nonzero = np.flatnonzero(histogram)
            yield {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "n": histogram[nonzero],
            }

    labelled = docs.select(
        _extract_language_code("lang").alias("lang"),
        sanitize_text("text").alias("text"),
    )
    partial_counts = map_batches(
        labelled.dropna(subset="lang"),
        count_trigrams,
        "lang string, bucket long, n long",
    )
    totals = (
        partial_counts.filter(col("bucket") != _NO_EVIDENCE)
        .groupBy("lang", "bucket")
        .sum("n")
    )
    labels, buckets, sums = (column.to_numpy() for column in totals.toArrow().columns)
    languages, language_indices = np.unique(labels, return_inverse=True)
    counts = np.full((max(len(languages), 1), 1 << _BUCKET_BITS), float(smoothing))
    counts[language_indices, buckets] += sums
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    log_probabilities[:, _NO_EVIDENCE] = 0
    return TextModel(list(languages) or [UNDETERMINED], log_probabilities)


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    prior_strength: float = 5.0,
    declaration_accuracy: float = 0.8,
) -> DataFrame:
    """Predict the language of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``language``, its posterior ``confidence``, and the signals used:
    ``text_language``, ``declared_language``, ``host`` and ``suffix``. ``prior_strength`` is the
    pseudocount of each smoothing prior, in pages. ``declaration_accuracy`` is the assumed accuracy
    of declared languages before it is updated from the crawl.

    All visible text is used, excluding scripts, navigation and footers. Null, empty or unparseable
    signals are returned as null and ignored, so a page with no signals gets the crawl's most
    common language. Ties are broken alphabetically. Duplicate rows are counted separately, other
    columns are ignored, and empty input gives an empty result.
    """
    languages = array(*map(lit, model.languages))
    signals = materialize(_extract_language_signals(pages, model))
    crawl_votes = np.array(signals.agg(_sum_votes("votes", model)).first()[0])
    host_votes = materialize(
        signals.dropna(subset="host")
        .groupBy("suffix", "domain", "host")
        .agg(_sum_votes("votes", model).alias("host_votes"))
    )
    with_priors = lookup_join(
        signals, _host_priors(host_votes, crawl_votes, model, prior_strength), ["host"]
    )
    crawl_prior = lit(((crawl_votes + 1) / (crawl_votes + 1).sum()).tolist())
    prior = coalesce(
        _smooth_votes("host_votes", "votes", col("prior"), prior_strength), crawl_prior
    )
    declaration_likelihoods = _declaration_likelihoods(
        signals, model, prior_strength, declaration_accuracy
    )
    context_scores = zip_with(prior, declaration_likelihoods, lambda a, b: log(a * b))
    scored = with_priors.withColumn(
        "odds", zip_with("log_likelihoods", context_scores, lambda a, b: a + b)
    )
    scored = scored.withColumn("best", array_max("odds"))

    def get_top_language(scores: str) -> Column:
        return element_at(
            languages, array_position(scores, array_max(scores)).cast("int")
        )

    normalizer = aggregate("odds", lit(0.0), lambda acc, x: acc + exp(x - col("best")))
    return scored.select(
        "page_id",
        get_top_language("odds").alias("language"),
        (1 / normalizer).alias("confidence"),
        when(col("n_grams") > 0, get_top_language("log_likelihoods")).alias(
            "text_language"
        ),
        "declared_language",
        "host",
        "suffix",
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page signals. ``votes`` is the text-only posterior, or zeros without text."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        unescaped = pa.array(map(html.unescape, texts.to_pylist()), pa.large_string())
        scores, n_grams = broadcast_model.value.log_likelihoods(unescaped)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        posteriors = odds / odds.sum(axis=1, keepdims=True) * (n_grams > 0)[:, None]
        offsets = np.arange(len(texts) + 1) * scores.shape[1]
        return {
            "log_likelihoods": list_array(scores.ravel(), offsets),
            "votes": list_array(posteriors.ravel(), offsets),
            "n_grams": n_grams,
        }

    def extract_or_null(text: Column | str, pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    schema = "log_likelihoods array<double>, votes array<double>, n_grams int"
    declarations = (
        _extract_language_code(extract_or_null("html", pattern))
        for pattern in _DECLARATION_PATTERNS
    )
    signals = pages.select(
        "page_id",
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        coalesce(*declarations).alias("declared_language"),
        map_texts(
            regexp_replace("html", _BOILERPLATE_PATTERN, " "), score_texts, schema
        ).alias("text"),
    )
    suffix = extract_or_null("host", rf"(?:^|\.)({_DOMAIN_SUFFIX_PATTERN})")
    domain = coalesce(
        extract_or_null("host", rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})"), "host"
    )
    return signals.select(
        "*", "text.*", suffix.alias("suffix"), domain.alias("domain")
    ).drop("text")


def _sum_votes(votes_col: str, model: TextModel) -> Column:
    return array(
        *(zeroifnull(F.sum(col(votes_col)[i])) for i in range(len(model.languages)))
    )


def _smooth_votes(
    votes: Column | str, excluded_votes: str, prior: Column, prior_strength: float
) -> Column:
    """Return the Dirichlet posterior mean of ``votes - excluded_votes``, given ``prior``."""
    remaining_votes = zip_with(
        votes, excluded_votes, lambda a, b: greatest(a - b, lit(0.0))
    )
    counts = zip_with(
        remaining_votes, prior, lambda count, prob: count + prior_strength * prob
    )

    def normalize(total: Column) -> Column:
        return transform(counts, lambda count: count / total)

    return aggregate(counts, lit(0.0), lambda a, b: a + b, normalize)


def _host_priors(
    host_votes: DataFrame,
    crawl_votes: np.ndarray,
    model: TextModel,
    prior_strength: float,
) -> DataFrame:
    """Return each host's ``host_votes`` and a ``prior`` estimated from all other hosts."""
    hosts = host_votes
    for level in ("domain", "suffix"):
        level_votes = host_votes.groupBy(level).agg(
            _sum_votes("host_votes", model).alias(f"{level}_votes")
        )
        hosts = lookup_join(hosts, level_votes, [level])
    hosts = hosts.withColumn("prior", lit([1 / len(crawl_votes)] * len(crawl_votes)))
    parent_votes = lit(crawl_votes.tolist())
    for child_col in ("suffix_votes", "domain_votes", "host_votes"):
        hosts = hosts.withColumn(
            "prior",
            _smooth_votes(parent_votes, child_col, col("prior"), prior_strength),
        )
        parent_votes = col(child_col)
    return hosts.select("host", "host_votes", "prior")


def _declaration_likelihoods(
    signals: DataFrame,
    model: TextModel,
    prior_strength: float,
    declaration_accuracy: float,
) -> Column:
    """Return P(declared | language) for each language, or 1 for a missing or unknown declaration.

    The confusion matrix is estimated from the crawl, so a template's default ``lang="en"``
    carries less weight than a deliberate ``lang="de"``.
    """
    n_languages = len(model.languages)
    counts = prior_strength * (
        declaration_accuracy * np.eye(n_languages)
        + (1 - declaration_accuracy) / n_languages
    )
    declared_pages = signals.filter(col("declared_language").isin(*model.languages))
    votes_by_declaration = declared_pages.groupBy("declared_language").agg(
        _sum_votes("votes", model)
    )
    for declared, votes in votes_by_declaration.collect():
        counts[model.languages.index(declared)] += votes
    likelihoods = np.vstack([np.ones(n_languages), counts / counts.sum(axis=0)])
    row_index = array_position(
        array(*map(lit, model.languages)), col("declared_language")
    )
    return F.slice(
        lit(likelihoods.ravel()),
        (zeroifnull(row_index) * n_languages + 1).cast("int"),
        lit(n_languages),
    )
