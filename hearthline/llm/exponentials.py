"""Fast float32 approximations of exp, using bit manipulation and basic arithmetic.

On some CPUs NumPy's exp is not vectorized and costs about 30 times as much as a multiplication, so it dominates the
runtime of a small network. Both functions operate in place on contiguous arrays, require inputs with an absolute
value of at most `MAX_ABS_EXPONENT`, and fall back to `np.exp` for other dtypes.
"""

import math

import numpy as np

MAX_ABS_EXPONENT = 60

_FRACTION_BITS, _EXPONENT_BIAS = 23, 127
_CACHE_BLOCK_SIZE = 2**15
# Adding this rounds a float32 to the nearest integer and leaves that integer plus the exponent bias in the low bits.
_ROUNDING_BIAS = 1.5 * 2**_FRACTION_BITS + _EXPONENT_BIAS
# Polynomial approximation of 2 ** x on [-1/2, 1/2], with the highest-degree coefficient first.
_CHEBYSHEV_NODES = np.polynomial.chebyshev.chebpts1(5) / 2
_EXP2_COEFFICIENTS = np.polyfit(_CHEBYSHEV_NODES, 2**_CHEBYSHEV_NODES, 4).tolist()


def close_exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp to a relative error of 1e-5, as an integer power of two times a polynomial in the remainder."""
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    flat_values = values.reshape(-1)
    for start in range(0, len(flat_values), _CACHE_BLOCK_SIZE):
        block = flat_values[start : start + _CACHE_BLOCK_SIZE]
        block *= 1 / math.log(2)
        power_of_two = block + _ROUNDING_BIAS
        factor = power_of_two - _ROUNDING_BIAS
        block -= factor
        np.multiply(block, _EXP2_COEFFICIENTS[0], out=factor)
        for coefficient in _EXP2_COEFFICIENTS[1:-1]:
            factor += coefficient
            factor *= block
        factor += _EXP2_COEFFICIENTS[-1]
        bits = power_of_two.view(np.uint32)
        bits <<= _FRACTION_BITS
        np.multiply(power_of_two, factor, out=block)
    return values


def rough_exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp to within 4%, which is accurate enough for gradients.

    Interpolates linearly between powers of two (Schraudolph, 1999).
    """
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    values *= 2**_FRACTION_BITS / math.log(2)
    values += (
        _EXPONENT_BIAS - 0.045
    ) * 2**_FRACTION_BITS  # the offset balances over- and underestimates
    values.view(np.int32)[...] = values.astype(np.int32)
    return values
