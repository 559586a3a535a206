"""Canonical text templates that replace numbers, units and names with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skipcast.llm.expressions import index_range, let

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PLACEHOLDERS = (NUMBER, UNIT, NAME)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, currency and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters centimetre centimetres meter meters
    metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile
    miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound
    pounds ml liter liters litre litres cup cups pint pints quart quarts gallon gallons second
    seconds minute minutes hour hours day days week weeks month months year years mph kph ° degree
    degrees celsius fahrenheit $ € £ ¥ cent cents dollar dollars euro euros yen % percent
""".split()
# Common English sentence starters, which are not treated as names when capitalized.
FUNCTION_WORDS = """
    a about after all an and any are as at be because before both but by calculate can compute did
    do does during each every find for from given had has have he her here his how however if in
    into is it its later let many may more most much my no not now of on or our she since so some
    such suppose than that the their then there these they this those to under was we were what
    when where which while who whose why will with without would you your
""".split()

# Matches a word, a number with separators, or a unit symbol. Punctuation is skipped.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++){0,6}+|[$€£¥%°]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case. Null text returns null."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def canonicalize_token(token: Column, lower_token: Column) -> Column:
    """Return the token's placeholder, falling back to its lowercase form, ``lower_token``."""
    is_name = (
        (token != lower_token)
        & ~lower_token.isin(FUNCTION_WORDS)
        & token.rlike(_CAPITALISED)
    )
    starts_with_digit = (lower_token < ":") & (lower_token >= "0")
    quantity_placeholder = F.when(lower_token.isin(UNITS), UNIT).otherwise(NUMBER)
    return (
        F.when(
            starts_with_digit | lower_token.isin(UNITS + NUMBER_WORDS),
            quantity_placeholder,
        )
        .when(is_name, NAME)
        .otherwise(lower_token)
    )


def to_template(text: Column) -> Column:
    """Convert text to canonical tokens: "Ann ran 5 km." becomes <name> ran <number> <unit>."""
    return F.transform(
        tokenize(text), lambda token: canonicalize_token(token, F.lower(token))
    )


def is_placeholder(token_hash: Column, *placeholders: str) -> Column:
    """Check whether a hash from ``token_representations`` matches any of the given placeholders."""
    return token_hash.isin(
        *(F.xxhash64(F.lit(placeholder)) for placeholder in placeholders)
    )


def token_representations(tokens: Column, lower_tokens: Column) -> Column:
    """Return three token representations as structs of ``is_template``, ``hashes`` and ``bounds``.

    The first hashes the literal lowercase tokens, and the second hashes their template token by
    token. The third collapses multi-word names and spelled-out numbers, such as "Mary Lee" and
    "twenty five", into one placeholder each; its hashes are null if there is nothing to collapse.
    Only the third has ``bounds``: the token offset of each hash, followed by the total token count.
    """
    num_tokens = F.array_size(lower_tokens)

    def make_struct(
        is_template: bool, hashes: Column, bounds: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(is_template).alias("is_template"),
            hashes.alias("hashes"),
            F.lit(bounds).cast("array<int>").alias("bounds"),
        )

    def build_from_template(template_hashes: Column) -> Column:
        def is_continuation(i: Column) -> Column:
            is_number_word = lower_tokens[i].isin(NUMBER_WORDS)
            matches_previous = template_hashes[i].eqNullSafe(
                F.get(template_hashes, i - 1)
            )
            return matches_previous & (
                is_placeholder(template_hashes[i], NAME) | is_number_word
            )

        def build_from_offsets(offsets: Column) -> Column:
            literal = make_struct(
                False, F.transform(lower_tokens, lambda token: F.xxhash64(token))
            )
            merged = F.transform(offsets, lambda i: template_hashes[i])
            merged = F.when(F.array_size(offsets) < num_tokens, merged)
            bounds = F.concat(offsets, F.array(num_tokens))
            return F.array(
                literal,
                make_struct(True, template_hashes),
                make_struct(True, merged, bounds),
            )

        return let(
            F.filter(index_range(num_tokens), lambda i: ~is_continuation(i)),
            build_from_offsets,
        )

    def hash_canonical_token(token: Column, lower_token: Column) -> Column:
        return F.xxhash64(canonicalize_token(token, lower_token))

    return let(
        F.zip_with(tokens, lower_tokens, hash_canonical_token), build_from_template
    )
