"""Compare sparse logistic regression with the dense implementation."""

import numpy as np
import pytest

from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.sparse_logistic import SparseMatrix, fit_sparse_logistic


@pytest.mark.parametrize("shape", [(2000, 40), (100, 300), (50, 0), (0, 5), (0, 0)])
@pytest.mark.parametrize("bias", [-1, -1000])
def test_sparse_fit_matches_dense_fit(shape, bias):
    rng = np.random.default_rng(0)
    features = rng.poisson(0.05, shape)
    labels = (
        rng.random(shape[0]) < sigmoid(bias + features @ rng.normal(0, 2, shape[1]))
    ) * 1.0
    dense = fit_logistic(features, labels, lasso=0.02, ridge=0.2)
    sparse = fit_sparse_logistic(
        SparseMatrix.of(features), labels, lasso=0.02, ridge=0.2
    )
    assert [sparse.bias, *sparse.weights] == pytest.approx(
        [dense.bias, *dense.weights], abs=0.01
    )
