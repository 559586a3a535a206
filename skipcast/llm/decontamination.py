"""Benchmark decontamination in Spark SQL, robust to changed numbers, names and units.

Token windows are hashed in two representations, verbatim and as a canonical template, and joined
with the benchmark's windows. Hits with the same alignment form one occurrence. A template
occurrence matches only if its slots are filled consistently. As long as the benchmark index is
small enough to broadcast, only the hits are shuffled, never the document texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import KEY, TEXT, attach, key_columns, unique_column_name
from skipcast.llm.expressions import index_range, let
from skipcast.llm.templates import (
    NAME,
    PLACEHOLDERS,
    is_placeholder,
    token_representations,
    tokenize,
)
from skipcast.operators.lookup import SizedTable, lookup

ITEM = "item_id"

_ITEM_KEY = (ITEM, "item_version", "item_tokens")
# Skip an item's merged-slot representation if it is shorter than this fraction of the original
# token count, as can happen with titles.
_MIN_MERGED_SHARE = 0.75


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a benchmark item in a document.

    Windows of ``window`` tokens must cover ``min_tokens`` of an item, or all of a shorter item.
    Items shorter than ``min_item_tokens`` are too generic to indicate contamination. An occurrence
    may have up to ``max_conflicts`` conflicts: identical slots filled with different values, or two
    distinct names mapped to the same name.

    A window that is mostly placeholders counts only as part of a wide window (``min_tokens`` long,
    or all of a shorter item) with at least ``window / 2`` non-placeholder tokens. Wide windows can
    only add matches: if they introduce a conflict, the occurrence is scored without them.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    max_conflicts: int = 0

    def __post_init__(self) -> None:
        if min(self.window, self.min_tokens, self.min_item_tokens) < 1:
            raise ValueError("window, min_tokens and min_item_tokens must be positive")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings | None = None
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Adds ``contaminated``, the matched ``item_ids``, their maximum ``coverage``, and
    ``reparameterised``, which is true if any match has different slot values. A name or spelled-out
    number may be replaced by one with a different word count.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case, punctuation and
    whitespace. Null and empty texts on either side never match. Duplicate documents and documents
    with a null id are flagged like any other. Duplicate items count once. An item with a null id
    still flags a document but is omitted from ``item_ids``.
    """
    per_document = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set(ITEM)).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )

    def build_flag_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "coverage": F.zeroifnull(result["coverage"]),
            "reparameterised": F.coalesce(result["reparameterised"], F.lit(False)),
        }

    return attach(docs, per_document, build_flag_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    flag_column = unique_column_name(docs, "_is_clean")
    contaminated = (
        find_benchmark_matches(docs, benchmark, settings).select(*KEY).distinct()
    )
    flagged_docs = attach(
        docs, contaminated, lambda result: {flag_column: result.isNull()}
    )
    return flagged_docs.filter(F.col(flag_column)).drop(flag_column)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings | None = None
) -> DataFrame:
    """Return ``coverage`` and ``reparameterised`` for each document ``KEY`` and matched item."""
    settings = settings or MatchSettings()
    index = SizedTable.of(_build_benchmark_index(benchmark, settings))
    widths = [row.width for row in index.rows.select("width").distinct().collect()]
    texts = docs.select(F.struct(*key_columns()).alias("key"), TEXT)
    windows = _explode_windows(texts, F.explode(F.lit(widths).cast("array<int>")))
    windows = windows.filter(F.col("is_template") | (F.col("width") <= settings.window))
    hits = lookup(
        windows.select("key.*", "is_template", "start", "hash", "span", "cuts"),
        SizedTable(index.rows.drop("width"), index.bytes),
        ["hash"],
        how="inner",
        match_nulls=False,
        row_id=[*KEY, "start"],
    ).withColumn("values", _slot_values())
    covered_count = F.size(F.array_distinct(F.flatten(F.collect_set("covered"))))
    return (
        _score_alignments(hits, settings)
        .filter(F.col("conflicts") <= settings.max_conflicts)
        .groupBy(*KEY, *_ITEM_KEY)
        .agg(
            covered_count.alias("covered"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .filter(F.col("covered") >= F.least("item_tokens", F.lit(settings.min_tokens)))
        .groupBy(*KEY, ITEM)
        .agg(
            F.max(F.col("covered") / F.col("item_tokens")).alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )


def _explode_windows(texts: DataFrame, width: Column) -> DataFrame:
    """Explode texts into one row per token representation and sliding window.

    Adds the window's ``hash``, its token hashes (``kinds``), its lowercase tokens (``span``) and,
    where slots can span several tokens, the slot boundaries (``cuts``). All are simple slices, so
    codegen can defer computing them until a window has matched in the join.
    """
    start, size = F.col("start"), F.col("width")
    span_start, span_end = (
        F.coalesce(F.col("bounds")[i], i) for i in (start, start + size)
    )
    return (
        texts.withColumn("tokens", tokenize(F.col(TEXT)))
        .withColumn("lowered", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            *texts.columns,
            "lowered",
            F.inline(token_representations(F.col("tokens"), F.col("lowered"))),
        )
        .withColumn("width", width)
        .withColumn("start", F.explode(index_range(F.array_size("hashes") - size + 1)))
        .withColumns(
            {
                "hash": F.xxhash64("is_template", F.slice("hashes", start + 1, size)),
                "kinds": F.slice("hashes", start + 1, size),
                "span": F.slice("lowered", span_start + 1, span_end - span_start),
                "cuts": F.slice("bounds", start + 1, size + 1),
            }
        )
    )


def _slot_values() -> Column:
    """Return the source text for each element of a window's ``kinds``."""
    bounds = F.col("cuts")

    def get_slot_text(i: Column) -> Column:
        return F.array_join(
            F.slice("span", bounds[i] - bounds[0] + 1, bounds[i + 1] - bounds[i]), " "
        )

    slot_texts = F.transform(index_range(F.array_size(bounds) - 1), get_slot_text)
    return F.when(bounds.isNull(), F.col("span")).otherwise(slot_texts)


def _build_benchmark_index(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build an index with one row per item window, keyed by ``hash``.

    Items that share a window are never aggregated into one row. Items are also indexed in
    lowercase, because names cannot be detected in a lowercase document. Template windows that are
    mostly placeholders would match any numeric table, so they are replaced by the enclosing wide
    windows that have enough non-placeholder tokens.
    """
    case_variants = F.explode(F.array(TEXT, F.lower(TEXT))).alias(TEXT)
    items = benchmark.select(
        ITEM, F.xxhash64(TEXT).alias("item_version"), case_variants
    )
    max_widths = (settings.window, max(settings.window, settings.min_tokens))
    widths = F.array(
        *(F.least(F.array_size("hashes"), F.lit(limit)) for limit in max_widths)
    )

    def has_enough_words(token_hashes: Column) -> Column:
        word_count = F.size(
            F.filter(token_hashes, lambda h: ~is_placeholder(h, *PLACEHOLDERS))
        )
        return 2 * word_count >= F.least(F.size(token_hashes), F.lit(settings.window))

    def is_excluded_window(offset: Column) -> Column:
        return ~has_enough_words(F.slice("kinds", offset + 1, settings.window))

    is_narrow = F.col("width") <= settings.window
    covers_excluded = F.exists(
        index_range(F.col("width") - settings.window + 1), is_excluded_window
    )
    is_informative = has_enough_words(F.col("kinds")) & (is_narrow | covers_excluded)
    item_start = F.col("start").alias("item_start")
    return (
        _explode_windows(items, F.explode(F.array_distinct(widths)))
        .withColumn("item_tokens", F.array_size("hashes"))
        .filter(F.col("item_tokens") >= settings.min_item_tokens)
        .filter(F.col("item_tokens") >= _MIN_MERGED_SHARE * F.array_size("lowered"))
        .filter(F.when(F.col("is_template"), is_informative).otherwise(is_narrow))
        .select(
            "hash",
            "width",
            *_ITEM_KEY,
            item_start,
            _slot_values().alias("originals"),
            "kinds",
        )
        .distinct()
    )


def _score_alignments(hits: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compute the ``covered`` item tokens and the number of slot ``conflicts`` for each alignment
    of an item with a document, both with and without wide windows."""
    item_start = F.col("item_start")

    def build_binding(token_hash: Column, i: Column) -> Column:
        old = F.col("originals")[i]
        new = F.col("values")[i]
        return F.struct(token_hash.alias("kind"), old.alias("old"), new.alias("new"))

    def is_slot(binding: Column) -> Column:
        return is_placeholder(binding["kind"], *PLACEHOLDERS)

    def is_name(slot: Column) -> Column:
        return is_placeholder(slot["kind"], NAME)

    def is_changed(slot: Column) -> Column:
        # A merged slot at the boundary of an occurrence may include an adjacent word.
        old, new = (
            F.concat(F.lit(" "), slot[field], F.lit(" ")) for field in ("old", "new")
        )
        return ~old.contains(new) & ~new.contains(old)

    def drop_prefixed_duplicates(slots: Column) -> Column:
        """Drop name bindings that differ from another only by leading words, such as a heading."""

        def is_prefixed_duplicate(slot: Column) -> Column:
            def is_suffix(other: Column) -> Column:
                ends_with_other = slot["new"].endswith(
                    F.concat(F.lit(" "), other["new"])
                )
                return (slot["old"] == other["old"]) & ends_with_other

            return (
                is_name(slot) & slot["new"].contains(" ") & F.exists(slots, is_suffix)
            )

        return F.filter(slots, lambda slot: ~is_prefixed_duplicate(slot))

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    slots = F.filter(F.transform("kinds", build_binding), is_slot)
    covered_positions = F.sequence(item_start, item_start + F.size("kinds") - 1)

    def aggregate_hits(condition: Column) -> Column:
        return F.struct(
            collect_union(F.when(condition, covered_positions)).alias("covered"),
            let(
                collect_union(F.when(condition, slots)), drop_prefixed_duplicates
            ).alias("slots"),
        )

    extents = F.array(
        aggregate_hits(F.lit(True)), aggregate_hits(F.size("kinds") <= settings.window)
    )
    name_slots = F.filter("slots", is_name)
    return (
        hits.groupBy(
            *KEY,
            *_ITEM_KEY,
            "is_template",
            (F.col("start") - item_start).alias("shift"),
        )
        .agg(F.array_distinct(extents).alias("extents"))
        .select(*KEY, *_ITEM_KEY, F.inline("extents"))
        .withColumns(
            {
                "conflicts": count_duplicates(F.col("slots.old"))
                + count_duplicates(name_slots["new"]),
                "reparameterised": F.exists("slots", is_changed),
            }
        )
    )
