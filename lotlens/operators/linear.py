"""Solve sparse linear systems whose coefficients are stored in a DataFrame."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.columns import literal_array, literal_table
from lotlens.operators.joins import lookup_join
from lotlens.workspace import materialize

_TARGET_RESIDUAL = 1e-13
# Looser tolerance that allows for rounding error once the Krylov subspace stops growing.
_MAX_RESIDUAL = 1e-9


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm fails to converge."""


def solve(
    matrix_df: DataFrame, rhs_df: DataFrame, max_iterations: int = 500
) -> DataFrame:
    """Solve ``A @ x = b`` for every value column ``b`` of ``rhs_df``, using GMRES (Saad and Schultz, 1986).

    ``rhs_df`` has one row per ``unknown``, a string. ``matrix_df`` has one row per coefficient, with
    the columns ``equation``, ``unknown`` and ``coefficient``. The result has the shape of ``rhs_df``.
    The matrix stays distributed and is scanned once per iteration. As with model weights in MLlib,
    the driver holds only vectors with one value per unknown.
    """
    spark = rhs_df.sparkSession
    rhs_table = rhs_df.toArrow().sort_by("unknown")
    value_columns = [name for name in rhs_df.columns if name != "unknown"]
    n_unknowns = rhs_table.num_rows
    for name in ("equation", "unknown"):
        index_df = literal_table(
            spark,
            enumerate(rhs_table["unknown"].to_pylist()),
            f"{name}_no int, {name} string",
        )
        matrix_df = lookup_join(matrix_df, index_df, [name], "inner", salt=False)
    equations_df = materialize(
        matrix_df.groupBy("equation_no").agg(
            F.expr(
                "sort_array(collect_list(struct(unknown_no, coefficient))) AS terms"
            ),
            F.expr("sum(if(equation = unknown, coefficient, 0D)) AS diagonal"),
        )
    )

    def collect_dense(*exprs) -> np.ndarray:
        collected = equations_df.select("equation_no", *exprs).toArrow()
        dense = np.zeros((n_unknowns, len(exprs)))
        dense[collected[0].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in collected.columns[1:]]
        )
        return dense

    def dot_product(vector: np.ndarray):
        values = literal_array(vector.tolist(), "double")
        return F.aggregate(
            "terms",
            F.lit(0.0),
            lambda acc, term: acc + term.coefficient * values[term.unknown_no],
        )

    diagonal = collect_dense("diagonal")
    preconditioner = 1 / np.where(diagonal == 0, 1, diagonal)
    rhs = np.column_stack(
        [rhs_table[name].to_numpy().astype(float) for name in value_columns]
    )
    solution = preconditioner * _run_gmres(
        lambda block: collect_dense(
            *[
                dot_product(vector).alias(f"x{i}")
                for i, vector in enumerate((preconditioner * block).T)
            ]
        ),
        rhs,
        max_iterations,
    )
    return spark.createDataFrame(
        pa.table(
            {"unknown": rhs_table["unknown"], **dict(zip(value_columns, solution.T))}
        )
    )


def _run_gmres(matmul, rhs: np.ndarray, max_iterations: int) -> np.ndarray:
    """Run block GMRES, extending one orthonormal Krylov basis until all columns of ``rhs`` converge."""
    basis = basis_images = np.empty((len(rhs), 0))
    new_vectors = rhs
    rhs_norms = np.linalg.norm(rhs, axis=0)
    for _ in range(max_iterations + 1):
        weights = np.linalg.lstsq(basis_images, rhs, rcond=None)[0]
        residuals = np.linalg.norm(basis_images @ weights - rhs, axis=0)
        for vector in new_vectors.T:
            direction = vector - basis @ (basis.T @ vector)
            direction -= basis @ (basis.T @ direction)
            if np.linalg.norm(direction) > _TARGET_RESIDUAL * np.linalg.norm(vector):
                basis = np.column_stack([basis, direction / np.linalg.norm(direction)])
        is_exhausted = basis.shape == basis_images.shape
        if (
            residuals
            <= rhs_norms * (_MAX_RESIDUAL if is_exhausted else _TARGET_RESIDUAL)
        ).all():
            return basis[:, : len(weights)] @ weights
        if is_exhausted:
            raise NotConvergedError("the equations have no single solution")
        new_vectors = matmul(basis[:, basis_images.shape[1] :])
        basis_images = np.hstack([basis_images, new_vectors])
    raise NotConvergedError(f"no solution within {max_iterations} iterations")
