"""Whitening of embeddings by an exact covariance.

Components are put on an integer grid. Each task packs its rows by bit planes: one bit of
one dimension, 64 rows to a word. The bits that two planes share, counted and weighted by
their places, add up to the exact cross-product of two dimensions. These sums are the same
in whatever order tasks finish or are repeated. They are centred as integers, and only then
become the covariance whose eigenvectors whiten the vectors.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import packed, stored, unpacked

ship_with_udfs(__name__)

SCALE = 1024
SHIFT = 100_000
LARGEST = 2.0**36  # larger components don't fit the integers used here
PRODUCTS = "dims int, i int, j int, total decimal(38,0)"
COMPONENTS = "component int, n long, sums array<decimal(38,0)>, axis array<double>, variance double, explained double"


def on_grid(vectors) -> np.ndarray:
    """The vectors' components as whole numbers, a row for each vector."""
    return np.floor(np.stack(vectors).astype("f8") * SCALE).astype("i8") + SHIFT


def _whole(bits: int):
    """A type that holds whole numbers of so many bits exactly."""
    return np.int64 if bits < 63 else object


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` in exact whole numbers, by counting the bits that planes share."""
    least = values.min(axis=0)
    shifted = values - least
    widths = [int(top).bit_length() for top in shifted.max(axis=0)]
    dims = np.repeat(np.arange(len(widths)), widths)
    places = np.concatenate([np.arange(w) for w in widths]).astype("i8")
    bits = np.packbits((shifted[:, dims] >> places).astype("u1") & 1, axis=0)
    words = np.zeros((len(dims), -len(bits) % 8 + len(bits)), "u1")
    words[:, :len(bits)] = bits.T
    planes = words.view("u8")
    kind = _whole(2 * max(widths) + len(values).bit_length())
    weights = np.array([1 << int(p) for p in places], kind)
    upper = np.zeros((len(widths), len(widths)), object)
    starts = np.cumsum([0, *widths])
    for i, width in enumerate(widths):
        rest = starts[i]
        if not width:
            continue
        shared = sum(np.bitwise_count(planes[t] & planes[rest:]).sum(axis=1, dtype="i8").astype(kind) * weights[t]
                     for t in range(starts[i], starts[i + 1])) * weights[rest:]
        filled = [j for j in range(i, len(widths)) if widths[j]]
        upper[i, filled] = np.add.reduceat(shared, [starts[j] - rest for j in filled]).astype(object)
    products = np.triu(upper) + np.triu(upper, 1).T
    sums, low = shifted.sum(axis=0).astype(object), least.astype(object)
    return products + np.outer(sums, low) + np.outer(low, sums) + len(values) * np.outer(low, low)


def _summed(batches):
    """The cross-products of all vectors of a task, with a constant 1 as last dimension: it gives sums and number."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for dims, rows in batch["embedding"].groupby(batch["embedding"].map(len)):
            values = on_grid(rows)
            values = np.concatenate([values, np.ones((len(values), 1), "i8")], axis=1)
            totals[dims] = totals.get(dims, 0) + cross_products(values)
    for dims, total in totals.items():
        i, j = np.triu_indices(dims + 1)
        yield pd.DataFrame({"dims": dims, "i": i, "j": j, "total": [Decimal(int(t)) for t in total[i, j]]})


def principal_axes(products: pd.DataFrame, most: int) -> pd.DataFrame:
    """The first ``most`` unit eigenvectors of the covariance, with their variance and its share (COMPONENTS)."""
    dims = int(products["i"].max())
    total = np.zeros((dims + 1, dims + 1), object)
    total[products["i"], products["j"]] = total[products["j"], products["i"]] = [int(t) for t in products["total"]]
    n, sums = total[dims, dims], total[dims, :dims]
    covariance = ((n * total[:dims, :dims] - np.outer(sums, sums)) / n**2).astype("f8")
    variances, axes = np.linalg.eigh(covariance)
    # What rounding leaves of a variance of zero is none.
    variances = np.where(variances > variances[-1] * dims * np.finfo("f8").eps, variances, 0.0)[::-1]
    trace = float(np.trace(covariance))
    return pd.DataFrame([(k + 1, n, [Decimal(s) for s in sums], axes[:, dims - 1 - k], variances[k],
                          variances[k] / trace if trace else None) for k in range(min(most, dims))])


def _projected(vector: str, n: int, sums: np.ndarray, axes: np.ndarray, variances: np.ndarray) -> Column:
    """deviation and whitened components of each vector; null for a component without variance."""
    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        values = on_grid(vectors)
        from_mean = n * values.astype(_whole(n.bit_length() + int(np.abs(values).max()).bit_length() + 1)) - sums
        most = int(np.abs(from_mean).max()).bit_length()
        deviation = (from_mean.astype(_whole(2 * most + len(sums).bit_length())) ** 2).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            white = (from_mean.astype("f8") / n) @ axes.T / np.sqrt(variances)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in deviation],
                             "whitened": [[w if v else None for w, v in zip(row, variances)] for row in white.tolist()]})
    return projected(vector)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each usable vector and each of its first ``components`` whitened components.

    The columns of ``vectors`` but ``embedding``, then component (from 1, by falling
    variance), n (vectors fitted on), deviation (squared distance from the mean, times n
    squared, exact), whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened components' covariance is from the identity at
    most; one value for all rows).

    Vectors that are null, empty or hold a null, non-finite or enormous (2^36) component are
    left out, as are those of another length than most have. Repeated rows count each time.
    A component without variance has null for whitened; without any usable vector there is
    no row. Result columns replace input columns of the same name.
    """
    sound = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)))
    usable = vectors.where((F.size("embedding") > 0) & sound)
    columns = [c for c in vectors.columns if c.lower() != "embedding"]
    results = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    products = stored(usable.select("embedding").mapInPandas(_summed, PRODUCTS).groupBy("dims", "i", "j")
                      .agg(F.sum("total").cast("decimal(38,0)").alias("total")), "vector-products")
    numbers = products.where("i = dims AND j = dims")
    commonest = numbers.orderBy(F.desc("total"), "dims").select("dims").first()
    dims = commonest["dims"] if commonest else 0
    axes = (products.where(F.col("dims") == dims).groupBy("dims")
            .applyInPandas(lambda rows: principal_axes(rows, components), COMPONENTS).orderBy("component").collect())
    # Only these few axes, as long as one vector each, reach the driver.
    n, sums = (axes[0]["n"], [int(s) for s in axes[0]["sums"]]) if axes else (1, [0])
    sums = np.array(sums, _whole(max(abs(s) for s in sums).bit_length()))
    white = _projected("embedding", n, sums, np.array([a["axis"] for a in axes]), np.array([a["variance"] for a in axes]))
    rows = stored(usable.where(F.size("embedding") == dims).select(packed(usable.select(*[F.col(f"`{c}`") for c in columns])), white.alias("w"))
                  .select("row", "w.*"), "whitened-vectors")
    pairs = [(i, j) for i, a in enumerate(axes) for j, b in enumerate(axes[:i + 1]) if a["variance"] and b["variance"]]
    off = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j)) for i, j in pairs]
    error = rows.agg(F.greatest(F.lit(None).cast("double"), F.lit(None).cast("double"), *off).alias("identity_error"))
    explained = F.array(*[F.lit(a["explained"]).cast("double") for a in axes]).cast("array<double>")
    parts = rows.select("row", "deviation", F.posexplode("whitened").alias("place", "whitened")).crossJoin(F.broadcast(error))
    return unpacked(parts.select("row", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                                 F.get(explained, F.col("place")).alias("explained"), "identity_error"), columns, results)
