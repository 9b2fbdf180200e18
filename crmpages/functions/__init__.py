"""Column expressions used by the jobs; all run inside the JVM."""

from crmpages.functions.columns import (
    alias_names,
    blank_if_null,
    clip,
    decode_label,
    decode_or_code,
    id_key,
    starts_with_any,
    text_length,
    to_minute,
    trim_spaces,
)
from crmpages.functions.text import (
    scrub_email_body,
    strip_braces,
    strip_entities,
    strip_tags,
    strip_tokens,
)

__all__ = [
    "alias_names",
    "blank_if_null",
    "clip",
    "decode_label",
    "decode_or_code",
    "id_key",
    "starts_with_any",
    "text_length",
    "to_minute",
    "trim_spaces",
    "scrub_email_body",
    "strip_braces",
    "strip_entities",
    "strip_tags",
    "strip_tokens",
]
