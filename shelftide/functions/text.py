"""Normalization of names, categories and SKUs. Whitespace always means Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from shelftide.functions import ColumnOrName, column
from shelftide.schemas import DEFAULT_CATEGORY

SKU_PREFIX_LENGTH = 3

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# A Greek sigma is not final if only case-ignorable marks, such as an apostrophe, separate it from the next letter.
_INNER_SIGMA = rf"Σ(?=['’.:·^`\p{{Mn}}\p{{Cf}}]+[{_CASED}])"


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return coalesce(column(text).rlike(r"(?U)\S"), lit(False))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim the name and collapse consecutive whitespace to a single space, preserving case."""
    return trim(regexp_replace(name, r"(?U)\s+", " "))


def title_case(text: ColumnOrName) -> Column:
    """Lowercase the letters that follow a cased letter and uppercase the others.

    Unlike `initcap`, a word also starts after a digit or an apostrophe: "4K", "Kid'S".
    """

    def capitalize(word: Column) -> Column:
        initial = substring(word, 1, 1)
        # Lowercase the whole word to preserve context-sensitive forms, such as the Greek final sigma.
        return concat(upper(initial), substr(lower(word), length(lower(initial)) + 1))

    text = regexp_replace(text, _INNER_SIGMA, "σ")
    tokens = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(tokens, capitalize), "")


def normalize_category(category: ColumnOrName) -> Column:
    """Convert a slug such as "home_garden" to "Home Garden". Null or empty input returns `DEFAULT_CATEGORY`."""
    trimmed = regexp_replace(category, r"(?U)^\s+|(?<!\s)\s+\z", "")
    title_cased = title_case(translate(trimmed, "-_", "  "))
    return when(column(category) != "", title_cased).otherwise(DEFAULT_CATEGORY)


def sku(source: ColumnOrName, source_id: ColumnOrName) -> Column:
    """Build a SKU from the uppercased source name prefix, a hyphen and `source_id`."""
    return concat(substring(upper(source), 1, SKU_PREFIX_LENGTH), lit("-"), source_id)


def words(text: ColumnOrName) -> Column:
    """Return the sorted, distinct, lowercased words of the text, preserving punctuation and accents."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(r"(?U)\S+"), 0))
    )
