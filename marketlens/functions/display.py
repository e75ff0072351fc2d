"""Format doubles for display, without thousands separators or scientific notation."""

from marketlens.functions.literals import double, string
from marketlens.functions.numeric import finite_or_null

# A double has at most 324 significant places after the decimal point and 309 before it.
_FULL_PRECISION_FORMAT = string("0." + "#" * 325)
_LIMB_DIGITS = 18
_LIMB_COUNT = 18
_MIN_INTEGRAL_DOUBLE = double(2**53)
# Any fraction large enough to round to a cent is an exact integer when scaled by this factor.
_FRACTION_SCALE = 2**60


def two_decimals(value: str) -> str:
    """Format the exact binary value to two decimals, ties away from zero: 1.005 gives ``1.00``.

    Spark's formatters either start from a double's shortest decimal representation or round half
    to even, so the cents are computed with integer arithmetic instead.
    """
    abs_value = f"abs({value})"
    scaled_fraction = (
        f"CAST(floor({abs_value} % 1 * {double(_FRACTION_SCALE)}) AS DECIMAL(19))"
    )
    cents = f"({scaled_fraction} * 100 + {_FRACTION_SCALE // 2}) DIV {_FRACTION_SCALE}"
    digits = f"""CASE
        WHEN {abs_value} < {_MIN_INTEGRAL_DOUBLE} THEN string(floor({abs_value}) + ({cents}) * 0.01)
        WHEN {finite_or_null(value)} IS NULL THEN string({abs_value})
        ELSE concat({_format_large_double(abs_value)}, '.00') END"""
    return _prefix_sign(value, digits)


def shortest_decimal(value: str) -> str:
    """Format with the fewest decimals that round-trip: 7.0 gives ``7`` and 12.50 gives ``12.5``."""
    abs_value = f"abs({value})"
    digits = f"IF({finite_or_null(value)} IS NULL, string({abs_value}), format_number({abs_value}, {_FULL_PRECISION_FORMAT}))"
    return _prefix_sign(value, digits)


def _prefix_sign(value: str, digits: str) -> str:
    return f"concat(IF({value} < 0, '-', ''), {digits})"


def _format_large_double(abs_value: str) -> str:
    """Return the exact digits of a double >= 2**53, which the JVM's formatters pad with zeros.

    The value is rebuilt by repeatedly doubling the significand in an array of decimal limbs. A
    doubled limb is even, so adding a carry never triggers another carry.
    """
    base = 10**_LIMB_DIGITS
    exponent = f"greatest(int(log2({abs_value})) - 54, 1)"
    significand = f"bigint({abs_value} / pow(2, {exponent}))"
    limbs = f"""aggregate(
        sequence(1, {exponent}),
        array_append(array_repeat(0L, {_LIMB_COUNT - 1}), {significand}),
        (limbs, step) -> transform(
            limbs, (limb, i) -> limb * 2 % {base} + IF(get(limbs, i + 1) >= {base // 2}, 1, 0)))"""
    padded_limbs = (
        f"transform({limbs}, limb -> lpad(string(limb), {_LIMB_DIGITS}, '0'))"
    )
    return f"trim(LEADING '0' FROM array_join({padded_limbs}, ''))"
