"""Column expressions shared by the operators; all run inside Spark's codegen."""

from plume.functions.text import is_blank, strict_int, trimmed_code
from plume.functions.json import (
    json_syntax_ok,
    json_value,
    json_reject_reason,
    variant_type,
)

__all__ = [
    "is_blank", "strict_int", "trimmed_code",
    "json_syntax_ok", "json_value", "json_reject_reason", "variant_type",
]
