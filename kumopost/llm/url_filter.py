"""Classify URLs by allow and block rules, with exact results and no join or shuffle of the pages.

Each URL has a few candidate keys, each a host suffix followed by a path prefix. One Bloom filter cascade,
built over all keys in the corpus, identifies those that match a rule. A second, built over the rules,
identifies the block rules.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    run_start_mask,
    to_struct_array,
)
from kumopost.llm.batches import expand_struct
from kumopost.llm.bloom_cascade import build_cascade
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import scratch_tables

register_modules_by_value(__name__)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_col: str = "url",
    default: str = "allow",
    max_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching `rule` and `verdict`.

    A rule has a `host`, a `path` and a `verdict` (allow or block). It matches URLs on that host or any
    subdomain whose path starts with the rule's path. Length ties go to the longer host, and a rule
    listed with both verdicts blocks. Rules with a null or empty host are ignored, and a null path is
    treated as empty. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path follows up to
    `?` or `#`. Both are empty if the URL is null or has no `://`.

    Rows are classified independently and all are preserved, regardless of URL length, duplicates or null ids.
    Empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    `pages` is scanned three times and must not change between scans. `max_bytes` limits the size of each
    cascade, which needs about 4 bytes per rule.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host = _lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = pages.withColumns({"host": host, "path": path})
    with scratch_tables(pages.sparkSession) as materialize:
        rules_df = materialize(_validate_and_deduplicate_rules(rules))
        keys = _keys(rules_df.select("depth", "path_length").distinct().collect())
        rule_cascade = build_cascade(
            rules_df.select("key"),
            parsed_df.select(F.explode(keys).alias("key")),
            materialize,
            max_bytes,
        )
        block_cascade = build_cascade(
            rules_df.filter("blocks").select("key"),
            rules_df.select("key"),
            materialize,
            max_bytes,
        )

    def classify_batch(candidates: pa.Array) -> pa.Array:
        flat_keys = candidates.flatten()
        row_ids = offsets_to_row_ids(
            lengths_to_offsets(candidates.value_lengths().to_numpy())
        )
        matches = np.flatnonzero(rule_cascade.contains(flat_keys))
        lengths = np.array([len(key) for key in flat_keys.take(matches).to_pylist()])
        matches = matches[np.lexsort((-lengths, row_ids[matches]))]
        best_matches = matches[run_start_mask(row_ids[matches])]
        key_indices = np.full(len(candidates), -1)
        verdicts = np.full(len(candidates), default, object)
        key_indices[row_ids[best_matches]] = best_matches
        verdicts[row_ids[best_matches]] = np.where(
            block_cascade.contains(flat_keys.take(best_matches)), "block", "allow"
        )
        return to_struct_array(
            rule=flat_keys.take(pa.array(key_indices, mask=key_indices < 0)),
            verdict=pa.array(verdicts, pa.string()),
        )

    classification = F.arrow_udf(
        classify_batch, "rule string, verdict string"
    ).asNondeterministic()(keys)
    return expand_struct(parsed_df, classification, ["rule", "verdict"])


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _validate_and_deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. A malformed rule fails the job, since it could never work as intended."""
    normalized_df = rules.filter("host != ''").select(
        _lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_expr = "verdict IN ('allow', 'block') AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
    blocks_expr = f"IF({valid_expr}, verdict = 'block', raise_error(concat('malformed url rule: ', host, path)))"
    shape_exprs = "size(split(host, '[.]')) AS depth", "length(path) AS path_length"
    deduplicated_df = normalized_df.groupBy("host", "path").agg(
        F.expr(f"bool_or({blocks_expr}) AS blocks")
    )
    return deduplicated_df.selectExpr(
        "concat(host, path) AS key", "blocks", *shape_exprs
    )


def _keys(rule_shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's candidate keys, one per applicable (host label count, path length) pair, longest host first."""
    rule_shapes = F.from_json(
        F.lit(json.dumps(sorted(rule_shapes, reverse=True))), "array<array<int>>"
    )
    n_labels = F.size(F.split("host", "[.]"))

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.left("path", shape[1]))

    return F.transform(
        F.filter(
            rule_shapes,
            lambda shape: (shape[0] <= n_labels) & (shape[1] <= F.length("path")),
        ),
        build_key,
    )
