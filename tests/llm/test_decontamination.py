"""Tests for detecting verbatim and reparameterised benchmark items."""

from __future__ import annotations

from pyspark.sql import functions as F

from skipcast.llm.decontamination import drop_contaminated, flag_contaminated
from skipcast.llm.templates import token_representations, to_template, tokenize
from tests.llm import support
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import force_large_data_strategies

ITEM_SCHEMA = "item_id bigint, text string"

# All questions in this module are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the market and sells {3} {4} to {1}. On the way home {5} buys "
    "another {6} {4} from a miller. How many {4} of flour does {0} bring home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "12", "5", "kg", "Alice", "12"
)
SHORT_QUESTION = "Name the largest moon of that planet."
NUMERIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
]
BENCHMARK += [(4, "Why not?"), (5, None), (6, "")]

# Each case is (text, expected item IDs, expected reparameterised flag).
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", "\n "), [1], False),
    (ORIGINAL_QUESTION.title().replace(".", ";"), [1], False),
    (" ".join(ORIGINAL_QUESTION.split()[4:17]), [1], False),
    (" ".join(ORIGINAL_QUESTION.split()[4:16]), [], False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "Imran", "1,250.5", "seven", "pounds", "Zoë", "1,250.5"
        ),
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Alice", "Bob", "30", "8", "kg", "Alice", "30"
        ).lower(),
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Zoë", "Imran", "40", "7", "pounds", "Carl", "41"),
        [],
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "40", "7", "pounds", "Zoë", "40"),
        [],
        False,
    ),
    (f"{SHORT_QUESTION} {ORIGINAL_QUESTION}", [1, 2], False),
    (NUMERIC_QUESTION, [3], False),
    ("Totals 21 22 23 24 25 26 27 28 29 30 31 32 33 34 35", [], False),
    ("Why not?", [], False),
]


def test_numbers_units_and_names_become_placeholders(spark):
    text = F.lit("The baker Émile sold twelve loaves for $3.50 in 2 hours.")
    assert " ".join(spark.range(1).select(to_template(text)).first()[0]) == (
        "the baker <name> sold <number> loaves for <unit> <number> in <number> <unit>"
    )


def test_merged_representation_requires_multiword_name_or_spelled_number(spark):
    texts = ["Mary Lee owes twenty five", "Ann owes 25", "ann owes 20 5", "", None]
    cased_tokens = tokenize(F.col("text"))
    representations = token_representations(
        cased_tokens, F.transform(cased_tokens, lambda token: F.lower(token))
    )
    actual = dict(
        table(spark, enumerate(texts)).select("doc_id", representations).collect()
    )
    merged, unmerged = actual[0][2], actual[1][1]
    assert merged.bounds == [0, 2, 3, 5] and merged.hashes == unmerged.hashes
    assert [actual[doc_id][2].hashes for doc_id in range(1, 5)] == [None] * 4


def test_matches_items_with_consistent_slot_values(spark):
    rows = [
        (n, f"{random_text(n, 30)} {case[0]} {random_text(-n, 30)}")
        for n, case in enumerate(CASES)
    ]
    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(CASES)
    ]

    def collect_flags() -> list[tuple]:
        flagged_df = flag_contaminated(
            table(spark, rows), table(spark, BENCHMARK, ITEM_SCHEMA)
        )
        return sorted(map(tuple, flagged_df.drop("text", "coverage").collect()))

    assert collect_flags() == expected
    with force_large_data_strategies(spark):
        assert collect_flags() == expected


def test_multiword_names_and_numbers_match_single_slot(spark):
    template = "{0} has just paid {1} dollars to {2} for {3} red hats. What did {0} pay per hat?"
    short = template.format("Ann", "12", "Bob", "3")
    long = template.format("Mary Lee", "twenty-five", "Omar Khan", "5")
    inconsistent = template.format("Jo Park", "40", "Li", "7").replace("Jo", "Al", 1)
    # Matches the long question on every token except the first, which only a wide window covers.
    partial = template.format("Jo Park", "forty two", "Li Wei", "7").replace(
        "Jo", "Al", 1
    )
    docs_df = table(
        spark, enumerate([short, long, f"Hard Sums: {long}", inconsistent, partial])
    )

    def collect_flags(item_text: str) -> dict[int, bool]:
        contaminated_df = flag_contaminated(
            docs_df, table(spark, [(1, item_text)], ITEM_SCHEMA)
        ).filter("contaminated")
        return dict(contaminated_df.select("doc_id", "reparameterised").collect())

    assert collect_flags(long) == {0: True, 1: False, 2: False, 4: True}
    assert collect_flags(short) == {0: False, 1: True, 2: True}


def test_detects_reparameterised_number_heavy_questions(spark):
    items = [
        (1, "Tom ran 5 km in 20 minutes. How fast did Tom run?"),
        (2, "Tom ran 5 km in 20 minutes, Bob ran 3 km in 10 minutes."),
    ]
    cases = {
        "Ann ran 7 km in 30 minutes. How fast did Ann run?": ([1], 1.0, True),
        "Ann ran 7 km in 30 minutes, Li ran 2 km in 9 minutes.": ([2], 1.0, True),
        items[0][1]: ([1], 1.0, False),
        "Ann ran 7 km in 30 minutes. How fast did Bob run?": ([], 0.0, False),
        "Ann swam 7 km in 30 minutes. How fast did Ann run?": ([], 0.0, False),
        "Ann ran 7 km in 30 minutes.": ([], 0.0, False),
    }
    rows = [
        (n, f"{random_text(n, 30)} {text} {random_text(-n, 30)}")
        for n, text in enumerate(cases)
    ]
    flagged_df = flag_contaminated(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    ).orderBy("doc_id")
    assert flagged_df.select("item_ids", "coverage", "reparameterised").collect() == [
        *cases.values()
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        *make_edge_case_documents(),
        (906, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (7, SHORT_QUESTION),
        (7, SHORT_QUESTION),
    ]
    docs_df = support.with_conflicting_columns(table(spark, rows))
    clean_df = drop_contaminated(
        docs_df,
        table(spark, [(None, ORIGINAL_QUESTION), (2, SHORT_QUESTION)], ITEM_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        make_edge_case_documents()
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_reports_all_items_sharing_a_template(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Ann", "Ben", n, 500, "kg", "Ann", n))
        for n in range(200)
    ]
    docs_df = table(spark, [(1, ORIGINAL_QUESTION), (2, random_text(2, 50))])
    flagged_df = flag_contaminated(docs_df, table(spark, items, ITEM_SCHEMA)).select(
        "doc_id", "item_ids"
    )
    assert dict(flagged_df.collect()) == {1: list(range(200)), 2: []}
