"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from tapewise.functions.numeric import integer_part, parse_decimal, round_half_even
from tapewise.functions.symbols import canonical_symbol

__all__ = ["canonical_symbol", "integer_part", "parse_decimal", "round_half_even"]
