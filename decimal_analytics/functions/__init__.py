"""Column functions: operand parsing, exact arithmetic, rounding and line handling."""

from decimal_analytics.functions.arithmetic import (
    BAD_OPERAND,
    BAD_OPERATION,
    DIVIDE,
    ERROR_STATUSES,
    MULTIPLY,
    NULL_INPUT,
    OK,
    ZERO_DIVISOR,
    divide,
    is_tie,
    multiply,
    notice_text,
    operation_status,
    per_operation,
    quotient_equals,
    round_with_rule,
    to_whole,
)
from decimal_analytics.functions.operands import (
    Operand,
    is_numeric_text,
    normalized_op,
    operand_from_decimal,
    operand_from_double,
    operand_from_text,
    trim_space,
)
from decimal_analytics.functions.text import (
    count_occurrences,
    line_count,
    lines,
    strip_trailer,
    trailer,
)

__all__ = [
    "BAD_OPERAND",
    "BAD_OPERATION",
    "DIVIDE",
    "ERROR_STATUSES",
    "MULTIPLY",
    "NULL_INPUT",
    "OK",
    "ZERO_DIVISOR",
    "Operand",
    "count_occurrences",
    "divide",
    "is_numeric_text",
    "is_tie",
    "line_count",
    "lines",
    "multiply",
    "normalized_op",
    "notice_text",
    "operand_from_decimal",
    "operand_from_double",
    "operand_from_text",
    "operation_status",
    "per_operation",
    "quotient_equals",
    "round_with_rule",
    "strip_trailer",
    "to_whole",
    "trailer",
    "trim_space",
]
