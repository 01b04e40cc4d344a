"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from orderlake.llm.arrays import bounded_slices, get_binary_buffers, mix64
from orderlake.llm.frames import broadcast_with_code

_NGRAM_LENGTHS = range(3, 6)
_SCORED_BYTES = 2**19
_MOMENTUM = 0.9


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probability(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        rows, features, values = _extract_features(hosts, paths, len(self.weights))
        return _sigmoid(
            np.bincount(rows, self.weights[features] * values, len(hosts)) + self.bias
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host, ASCII-lowercased: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    feature_count: int = 2**18,
    l2_penalty: float = 1e-5,
    steps: int = 150,
) -> UrlModel:
    """Fit on ``(url, blocked)`` by gradient descent with momentum and balanced class weights.

    To bound the data collected to the driver, at most ``max_examples // 2`` distinct URLs per class
    are sampled by hash. Rows with nulls are ignored; with no examples, the model allows every URL.
    """
    distinct_urls = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    allowed_sample, blocked_sample = (
        distinct_urls.filter(col("blocked") == label)
        .orderBy(xxhash64("url"), "url")
        .limit(max_examples // 2)
        for label in (False, True)
    )
    examples = (
        allowed_sample.union(blocked_sample)
        .select(*_parts_with_boundary_markers("url"), "blocked")
        .toArrow()
    )
    hosts, paths, blocked = (column.combine_chunks() for column in examples.columns)
    labels = blocked.to_numpy(zero_copy_only=False).astype(np.int64)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    rows, features, values = _extract_features(hosts, paths, feature_count)
    active_features, features = np.unique(features, return_inverse=True)

    # Feature vectors have a squared norm near 3, so the loss curvature is below 1 and a learning
    # rate of 2 is stable.
    params = np.zeros(len(active_features) + 1)
    velocity = np.zeros(len(active_features) + 1)
    for _ in range(steps):
        logits = np.bincount(rows, params[features] * values, len(labels)) + params[-1]
        errors = (_sigmoid(logits) - labels) * sample_weights
        gradient = (
            np.bincount(features, errors[rows] * values, len(active_features))
            + l2_penalty * params[:-1]
        )
        velocity = _MOMENTUM * velocity - 2 * np.append(gradient, errors.sum())
        params += velocity
    weights = np.zeros(feature_count)
    weights[active_features] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, block_probability`` and ``verdict`` based on the ``url`` column.

    The longest matching rule takes precedence, with ties resolved to ``block``. If none matches,
    URLs with a probability above ``threshold`` are blocked. A null URL, or one without ``://``, has
    an empty host and path. Each row is scored independently on its full URL, with no shuffle.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    broadcast_model = broadcast_with_code(pages.sparkSession, model)

    @arrow_udf("double")
    def predict_probability(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            for chunk in bounded_slices(paths, _SCORED_BYTES):
                yield pa.array(
                    broadcast_model.value.block_probability(hosts[chunk], paths[chunk])
                )

    rule = _match_longest_rule(rules)
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn(
            "block_probability",
            predict_probability(*_parts_with_boundary_markers("url")),
        )
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], predicted_verdict),
            }
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _parts_with_boundary_markers(url: str) -> list[Column]:
    """Wrap the host and path in ``^`` and ``$`` so that n-grams capture prefixes and suffixes."""
    parts = {"host": extract_host(url), "path": extract_path(url)}
    return [
        concat(lit("^"), part, lit("$")).alias(name) for name, part in parts.items()
    ]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r.host), reverse=True
    )
    matches = (
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_features(
    hosts: pa.Array, paths: pa.Array, feature_count: int
) -> list[np.ndarray]:
    """Return hashed n-grams as a sparse COO matrix: row indices, feature indices and values.

    Host and path features are each scaled to approximately unit L2 norm.
    """
    entries = []
    for field_id, texts in enumerate((hosts, paths), 1):
        data, offsets = get_binary_buffers(texts)
        sizes = np.diff(offsets)
        row_ids = np.repeat(np.arange(len(texts)), sizes)
        scale = 1 / np.sqrt(len(_NGRAM_LENGTHS) * sizes)
        ngrams = np.full(len(data) + 1, field_id, np.uint64)
        for length in range(1, _NGRAM_LENGTHS.stop):
            ngrams = (ngrams[:-1] << 8) | data[length - 1 :]
            if length in _NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    row_ids[: len(ngrams)] == row_ids[length - 1 :]
                )
                feature_ids = (mix64(ngrams[valid_starts]) % feature_count).astype(
                    np.int64
                )
                entries.append(
                    (row_ids[valid_starts], feature_ids, scale[row_ids[valid_starts]])
                )
    return [np.concatenate(column) for column in zip(*entries)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
