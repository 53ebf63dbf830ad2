"""Count words and fields in lines of text. Every function expects a ``line_text`` column.

Tokens are kept verbatim: never trimmed, unquoted, case-folded or normalised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from edgeloom.functions import fields


def second_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Extract the second field of each line that still has one after dropping trailing empty fields."""
    stripped_line = fields.strip_trailing_separators(col("line_text"), separator)
    return lines.select(
        fields.second_field(stripped_line, separator).alias("token")
    ).dropna()


def last_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Extract the last non-empty field of each line, or the empty string for an empty line."""
    return lines.select(
        fields.last_field(col("line_text"), separator).alias("token")
    ).dropna()


def even_tokens(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Extract every second non-empty field of each line (the 2nd, 4th and so on)."""
    indexed_tokens = lines.select(
        posexplode(fields.tokens(col("line_text"), separator)).alias("index", "token")
    )
    return indexed_tokens.filter("index % 2 = 1").select("token")


# Rules for parsing the followed account from a raw edge line. They agree on well-formed two-field lines.
PARSING_RULES = {
    "second_field": second_fields,
    "last_field": last_fields,
    "even_tokens": even_tokens,
}


def raw_follower_count(lines: DataFrame, rule: str = "second_field") -> DataFrame:
    """Return ``(id, followers)`` from raw edge lines using one of the ``PARSING_RULES``; ids remain strings."""
    if rule not in PARSING_RULES:
        raise ValueError(f"rule must be one of {tuple(PARSING_RULES)}, not {rule!r}")
    return (
        PARSING_RULES[rule](lines)
        .groupBy(col("token").alias("id"))
        .agg(count("*").alias("followers"))
    )


def reader_disagreements(lines: DataFrame) -> DataFrame:
    """Return the accounts whose follower count differs between parsing rules, with the count for each rule."""
    parsed_dfs = (
        parse(lines).withColumn("rule", lit(rule))
        for rule, parse in PARSING_RULES.items()
    )
    counts = (
        reduce(DataFrame.union, parsed_dfs)
        .groupBy(col("token").alias("id"))
        .agg(
            *(
                count_if(col("rule") == rule).alias(f"by_{rule}")
                for rule in PARSING_RULES
            )
        )
    )
    count_cols = counts.columns[1:]
    return counts.filter(least(*count_cols) != greatest(*count_cols))


def last_token_count(lines: DataFrame, separator: str = " ") -> DataFrame:
    """Return ``(token, n)``, the number of lines ending with each token. Empty lines count under ``''``."""
    return last_fields(lines, separator).groupBy("token").agg(count("*").alias("n"))


def word_count(lines: DataFrame, separator: str = " ") -> DataFrame:
    """Return ``(token, n, n_last)``: each token's total count and how often it ends a line."""
    words = lines.select(fields.tokens(col("line_text"), separator).alias("words"))
    # Compute the size before exploding so that a long line's array is not copied to every output row.
    indexed_tokens = words.selectExpr(
        "words", "size(words) - 1 AS last_index"
    ).selectExpr("posexplode(words) AS (index, token)", "last_index")
    return indexed_tokens.groupBy("token").agg(
        count("*").alias("n"), expr("count_if(index = last_index) AS n_last")
    )
