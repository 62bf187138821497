"""Test the fast exp approximations against `np.exp`, both directly and within the GRU."""

import numpy as np
import pytest

from hearthline.llm import gru
from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.exponentials import MAX_ABS_EXPONENT, close_exp, rough_exp


@pytest.mark.parametrize(("exp", "tolerance"), [(close_exp, 1e-5), (rough_exp, 0.04)])
def test_approximation_error_is_within_tolerance(exp, tolerance):
    values = np.linspace(
        -MAX_ABS_EXPONENT, MAX_ABS_EXPONENT, 300_003, dtype=np.float32
    ).reshape(3, -1)
    expected = np.exp(values.astype(float))
    np.testing.assert_array_equal(exp(values.astype(float)), expected)
    np.testing.assert_allclose(exp(values), expected, rtol=tolerance)


@pytest.mark.parametrize("output_scale", [1, 100])
def test_float32_log_likelihoods_match_float64(output_scale):
    config = gru.NetworkConfig()
    rng = np.random.default_rng(0)
    weights = gru.init_weights(config, rng.integers(1, 1000, config.units))
    for name in ("class_output", "unit_output"):
        weights[name][..., :-1] *= output_scale
    offsets = lengths_to_offsets([1, 2, 2000, 30])
    token_ids = rng.integers(1, config.units, offsets[-1])
    token_ids[offsets[1:] - 1] = gru.END_TOKEN_ID
    expected = gru.compute_log_likelihoods(
        {name: values.astype(float) for name, values in weights.items()},
        token_ids,
        offsets,
        16,
    )
    np.testing.assert_allclose(
        gru.compute_log_likelihoods(weights, token_ids, offsets, 16),
        expected,
        rtol=1e-5,
    )
