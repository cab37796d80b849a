"""URL allowlists and blocklists of any size, applied as a sort-merge range join.

A rule specifies a host and a path prefix. With the host's labels reversed, `example.org/es/` has the key
`org.example#/es/`, and all keys with that prefix form one contiguous interval in sort order. Each URL has
one probe key for its own host and one for each parent domain. Rules and probes are sorted together and
range-partitioned, and a sweep over each partition maintains a stack of the open, nested intervals.

Neither side is broadcast. A skewed host can be split across partitions, and a rule is replicated only to
the partitions that its interval overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
)

from shelftide.llm.frames import join_results, text_or_empty
from shelftide.operators.ordered import (
    SEGMENT_COLUMN,
    SPLIT_COLUMN,
    OrderedGroups,
    sweep_segments,
)
from shelftide.operators.rows import last_per_key, union_all
from shelftide.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Sort order for events with equal keys.
OPENS, PROBES, CLOSES = 0, 1, 2
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"


def filter_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` (host and path, or null) and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest matching rule takes precedence; ties go to the
    longer host, then to `block`. Unmatched URLs get the `default` verdict.

    The host follows the first `://` and ends at `/`, `?` or `#`; only its ASCII letters are
    lowercased. The path ends at `?` or `#`. A null URL, or one without `://`, has an empty host and
    path and matches no rule. A null rule path is treated as empty. Rules without a host or verdict are
    ignored, as are those with a non-empty path that does not start with `/`. Rules are deduplicated.

    Long URLs are not truncated, duplicate rows are preserved, and empty input gives empty output.
    Existing columns with the output names are replaced; others are preserved.
    """
    url = text_or_empty(url_col)
    url_parts = {
        "host": _ascii_lowercase(regexp_extract(url, HOST_AND_PATH, 1)),
        "path": regexp_extract(url, HOST_AND_PATH, 2),
    }
    pages = pages.withColumns(url_parts)
    rules = _canonical_rules(rules)
    matches = _range_join(
        _build_probe_keys(pages.select("host", "path").distinct(), rules), rules
    )
    precedence = [length("rule"), "depth", col("verdict") == BLOCK, "verdict"]
    best_matches = last_per_key(matches, ["host", "path"], precedence)
    join_key = struct("host", "path")
    pages_with_verdicts = join_results(
        pages,
        join_key,
        materialize(best_matches.select(join_key.alias("key"), "rule", "verdict")),
    )
    return pages_with_verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lowercase(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _sort_key() -> Column:
    """Build the sort key: the host's last `depth` labels in reverse order, followed by the path."""
    domain = array_join(F.slice(_reversed_host_labels(), 1, col("depth")), ".")
    return concat(domain, lit("#"), "path").cast("binary").alias("key")


def _canonical_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lowercase(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    is_well_formed = col("host").rlike(r"^[^/?#]+\z") & col("path").rlike(r"^(/|\z)")
    valid_rules = rules.filter(is_well_formed & col("verdict").isNotNull())
    distinct_rules = valid_rules.distinct().withColumn(
        "depth", size(_reversed_host_labels())
    )
    return materialize(
        distinct_rules.select(
            _sort_key(), "depth", concat("host", "path").alias("rule"), "verdict"
        )
    )


def _build_probe_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build one probe key per URL for each host depth (number of labels) that occurs in the rules."""
    depths = rules.agg(collect_set("depth")).scalar()
    probes = urls.withColumn("depths", depths).withColumn("depth", explode("depths"))
    return materialize(
        probes.filter(col("depth") <= size(_reversed_host_labels())).select(
            _sort_key(), "host", "path"
        )
    )


def _range_join(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each probe to the innermost rule whose interval contains it."""
    events = [
        rules.withColumn("event", lit(OPENS)),
        probes.withColumn("event", lit(PROBES)),
        rules.withColumns(
            {"key": concat("key", lit(MAX_KEY_SENTINEL)), "event": lit(CLOSES)}
        ),
    ]
    segmented = OrderedGroups(union_all(events), [], ["key", "event", "host"]).rows
    spanned_segments = sequence(F.min(SEGMENT_COLUMN), F.max(SEGMENT_COLUMN)).alias(
        SEGMENT_COLUMN
    )
    intervals = segmented.filter(col("event") != PROBES).groupBy(
        SPLIT_COLUMN, "rule", "depth", "verdict"
    )
    intervals = intervals.agg(
        F.min("key").alias("key"), F.min("event").alias("event"), spanned_segments
    )
    sweep_events = union_all(
        [
            intervals.withColumn(SEGMENT_COLUMN, explode(SEGMENT_COLUMN)),
            segmented.filter(col("event") == PROBES),
        ]
    )
    return sweep_segments(
        sweep_events,
        keys=[],
        order=["key", "event", col("verdict") == BLOCK, "verdict"],
        inputs=["key", "event", "host", "path", "rule", "depth", "verdict"],
        sweep=_sweep_rule_intervals,
        outputs="host string, path string, rule string, depth int, verdict string",
    ).drop(SPLIT_COLUMN, SEGMENT_COLUMN)


def _sweep_rule_intervals(_: int, events: Iterator[tuple]) -> Iterator[tuple]:
    stack = []
    for key, event, host, path, *rule in events:
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if event == OPENS:
            stack.append((key, rule))
        elif stack:
            yield host, path, *stack[-1][1]
