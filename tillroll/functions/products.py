"""Product rules driven by words in the description."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a line as something other than a product sale.  A lower-cased
# description containing any of them anywhere is not a product.
NON_PRODUCT_WORDS = ("damaged", "sample", "postage", "lost", "found", "check", "adjustment")

# Category words, tested in this order on the upper-cased description.
CATEGORY_WORDS = (("GIFT", "Gift"), ("SET", "Set"))
DEFAULT_CATEGORY = "Regular"


def product_category(description: Column) -> Column:
    """Gift, Set or Regular by substring; null description gives null."""
    upper = F.upper(description)
    expr = None
    for word, name in CATEGORY_WORDS:
        cond = upper.contains(word)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(description.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(DEFAULT_CATEGORY)
    )


def is_non_product(description: Column, words=NON_PRODUCT_WORDS) -> Column:
    """True when the lower-cased description contains any keyword; null stays null."""
    lower = F.lower(description)
    return reduce(lambda a, b: a | b, [lower.contains(w) for w in words])
