"""Product name and category cleaning as native Column expressions.

The rules run inside the JVM (regexp_replace, split, transform), so cleaning
stays in whole-stage generated code. They are meant for a distinct set of raw
names (a dimension), which is then joined back to the facts.

Patterns use Java's ``(?U)`` flag so that ``\\s``, ``\\d`` and ``\\b`` follow
Unicode classes, as the catalog rules expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-word, case-sensitive typo fixes, longest pattern first.
NAME_TYPOS = [
    ("Sandwhich", "Sandwich"),
    ("expresso", "Espresso"),
    ("Griled", "Grilled"),
    ("Chiken", "Chicken"),
    ("churos", "Churros"),
    ("coffe", "Coffee"),
    ("Coffe", "Coffee"),
]

# Whole-word, case-insensitive abbreviations, longest pattern first.
ABBREVIATIONS = [
    ("dbl shot", "Double Shot"),
    ("reg", "Regular"),
    ("dbl", "Double"),
    ("lg", "Large"),
    ("sm", "Small"),
]

# Small words kept lower-case unless they start the name.
LOWERCASE_WORDS = ["and", "of", "the", "a", "an", "in", "on", "at", "to", "for"]

# Emoji stripped from category names, with any white space after them.
CATEGORY_EMOJI = "🍔🍟🌅🍰🥤🍕🌮🍗"

# Whole-value category typo fixes.
CATEGORY_FIXES = [("ENTREES", "Entrees"), ("Appitizers", "Appetizers")]


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _capitalized(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))


def _case_word(word: Column, index: Column) -> Column:
    is_caps = (word == F.upper(word)) & (word != F.lower(word)) & (F.length(word) > 1)
    digits_letters = word.rlike(r"(?U)^\d+[a-zA-Z]+$")
    small = F.lower(word).isin(*LOWERCASE_WORDS) & (index > 0)
    return (
        F.when(is_caps, word)
        .when(digits_letters, F.concat(F.regexp_extract(word, r"(?U)^(\d+)", 1), F.lower(F.regexp_extract(word, r"(?U)^\d+(.*)$", 1))))
        .when(small, F.lower(word))
        .otherwise(_capitalized(word))
    )


def clean_item_name(raw: Column) -> Column:
    """Clean a raw product name by the catalog's ordered rules.

    1. null or empty gives ''; strip white space
    2. whole-word, case-sensitive typo fixes
    3. '&' (with surrounding space) becomes ' and '; '-' becomes ' '
    4. whole-word, case-insensitive abbreviations
    5. '<digits>pcs' becomes '<digits>pc'; white space runs collapse
    6. per word: all-capital words (2+ chars) kept, digits+letters lower-cased,
       small words lower-cased unless first, others capitalised
    7. a leading word 'Fries' becomes 'French Fries'
    8. 'Coke' becomes 'Coca Cola' (when 'Coca Cola' is absent), then a leading
       'Large ' moves to the end
    9. 'Hashbrowns' becomes 'Hash Browns'; strip
    """
    name = strip_space(raw)
    for typo, fix in NAME_TYPOS:
        name = F.regexp_replace(name, rf"(?U)\b{typo}\b", fix)
    name = F.regexp_replace(name, r"(?U)\s*&\s*", " and ")
    name = F.regexp_replace(name, r"(?U)\s*-\s*", " ")
    for abbr, full in ABBREVIATIONS:
        name = F.regexp_replace(name, rf"(?iU)\b{abbr}\b", full)
    name = F.regexp_replace(name, r"(?iU)(\d+)pcs\b", "$1pc")
    name = F.regexp_replace(name, r"(?U)\s+", " ")
    words = F.filter(F.split(name, " "), lambda w: w != "")
    name = F.array_join(F.transform(words, lambda w, i: _case_word(w, i)), " ")
    name = F.when(name.startswith("Fries ") | (name == "Fries"), F.concat(F.lit("French "), name)).otherwise(name)
    has_coke = name.contains("Coke") & ~name.contains("Coca Cola")
    coke = F.replace(name, F.lit("Coke"), F.lit("Coca Cola"))
    coke = F.when(coke.startswith("Large "), F.concat(F.substring(coke, 7, 1 << 30), F.lit(" Large"))).otherwise(coke)
    name = F.when(has_coke, coke).otherwise(name)
    name = F.replace(name, F.lit("Hashbrowns"), F.lit("Hash Browns"))
    return F.when(raw.isNull() | (raw == ""), F.lit("")).otherwise(strip_space(name))


def clean_category(raw: Column) -> Column:
    """Clean a raw category: 'Unknown' for null or empty, listed emoji removed,
    white space collapsed, then two whole-value typo fixes. No case change."""
    cat = F.regexp_replace(strip_space(raw), rf"(?U)[{CATEGORY_EMOJI}]+\s*", "")
    cat = strip_space(F.regexp_replace(cat, r"(?U)\s+", " "))
    for wrong, right in CATEGORY_FIXES:
        cat = F.when(cat == wrong, F.lit(right)).otherwise(cat)
    return F.when(raw.isNull() | (raw == ""), F.lit("Unknown")).otherwise(cat)


def variation_suffix(variation_name: Column, clean_name: Column) -> Column:
    """Size or piece-count suffix of a square variation, first match wins."""
    pieces = F.regexp_extract(variation_name, r"(?U)(\d+)\s*piece", 1)
    return (
        F.when(variation_name.isNull() | (variation_name == "") | (variation_name == "Regular"), F.lit(""))
        .when((variation_name == "Double") & (clean_name.contains("Burger") | clean_name.contains("Espresso")), F.lit(" Double"))
        .when(pieces != "", F.concat(F.lit(" "), pieces, F.lit("pc")))
        .when((variation_name == "Large") & clean_name.contains("Fries"), F.lit(" Large"))
        .otherwise(F.lit(""))
    )
