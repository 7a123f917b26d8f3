"""SQL expressions for 3-element vectors and symmetric 3x3 matrices stored as flat 9-element arrays."""

from cytotally.functions.expressions import join_exprs


def dot(left: str, right: str) -> str:
    """Compute the dot product of two vector columns."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(3)) + ")"


def plus(left: str, right: str, factor: float = 1.0) -> str:
    """Compute ``left + factor * right`` element-wise."""
    return f"zip_with({left}, {right}, (a, b) -> a + {float(factor)!r}D * b)"


def matvec(matrix: str, vector: str) -> str:
    """Multiply a matrix column by a vector column."""
    rows = (
        " + ".join(f"{matrix}[{3 * i + j}] * {vector}[{j}]" for j in range(3))
        for i in range(3)
    )
    return f"array({join_exprs(rows)})"


def inverse(matrix: str) -> str:
    """Invert a nonsingular matrix column using its cofactors."""

    def entry(i: int, j: int) -> str:
        return f"{matrix}[{3 * (i % 3) + j % 3}]"

    def cofactor(i: int, j: int) -> str:
        return f"({entry(i + 1, j + 1)} * {entry(i + 2, j + 2)} - {entry(i + 1, j + 2)} * {entry(i + 2, j + 1)})"

    determinant = " + ".join(f"{entry(0, j)} * {cofactor(0, j)}" for j in range(3))
    cofactors = join_exprs(cofactor(i, j) for i in range(3) for j in range(3))
    return f"transform(array({cofactors}), cofactor -> cofactor / ({determinant}))"
