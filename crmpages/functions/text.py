"""Text cleaning of activity descriptions.

E-mail bodies arrive as raw HTML.  The report keeps their readable text by
removing, in this order: markup spans ``<...>``, leftover style selector
tokens, brace blocks ``{...}`` (style rules) and character codes such as
``&nbsp;`` or ``&#x2019;``.  Brackets do not nest, an opening bracket with no
closing one is kept, and character codes are deleted rather than decoded.
All steps are native regular expressions, so they stay in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmpages.config import EMAIL_STYLE_TOKENS

# A markup span: '<' up to the next '>', across line breaks.
TAG_PATTERN = r"<[^>]*>"
# A brace block: '{' up to the next '}'.
BRACE_PATTERN = r"\{[^}]*\}"
# A character code: decimal, hexadecimal or named, ended by ';'.
ENTITY_PATTERN = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_tokens(c: Column | str, tokens: tuple[str, ...] = EMAIL_STYLE_TOKENS, ignore_case: bool = True) -> Column:
    """Remove each literal token in turn; tokens are plain text, not patterns."""
    c = _col(c)
    flag = "(?i)" if ignore_case else ""
    for token in tokens:
        c = F.regexp_replace(c, flag + re.escape(token), "")
    return c


def strip_braces(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), BRACE_PATTERN, "")


def strip_entities(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), ENTITY_PATTERN, "")


def scrub_email_body(c: Column | str, tokens: tuple[str, ...] = EMAIL_STYLE_TOKENS, ignore_case: bool = True) -> Column:
    """The four removals in report order; no trimming afterwards."""
    return strip_entities(strip_braces(strip_tokens(strip_tags(c), tokens, ignore_case)))


def clean_description(description: Column | str, is_email: Column, ignore_case: bool = True) -> Column:
    """Report form of a description: blank NULL, trim spaces, and scrub
    non-empty e-mail bodies."""
    trimmed = F.trim(F.coalesce(_col(description), F.lit("")), F.lit(" "))
    return F.when(is_email & (F.length(trimmed) > 0), scrub_email_body(trimmed, ignore_case=ignore_case)).otherwise(
        trimmed
    )
