import numpy as np
import pytest

from shoptrail.llm.numbering import factorize


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("expected", [0, 50, 100_000])
def test_factorize_assigns_one_code_per_distinct_value_for_any_cardinality_hint(
    size, expected
):
    rng = np.random.default_rng(1)
    values = rng.choice(
        np.append(rng.integers(-(2**63), 2**63, 500), [0, -1, -(2**63), 2**63 - 1]),
        size,
    )
    codes, unique_indices = factorize(values, expected)
    assert values[unique_indices][codes].tolist() == values.tolist()
    assert len(unique_indices) == len(set(values))
