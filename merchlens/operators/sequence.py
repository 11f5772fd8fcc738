"""Per-product recurrent forecaster: an LSTM from 30 days of demand to the next 7.

Many series are trained in parallel: ``groupBy(product).applyInPandas`` hands each task
one product's series (bounded by its number of days) and a small NumPy LSTM (one
recurrent layer, a dense 7-output head, Adam on squared error) is trained there with a
seed derived from the product id. Inputs are scaled by the series' training mean.
The output has the same shape as the random forest's, so baselines, error measures
and alerts apply to either model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs

# Code run by Python workers ships with the UDFs that use it.
ship_with_udfs(__name__)

WINDOW = 30
HORIZON = 7
MODEL_NAME = "lstm"
NAIVE_MODEL = "repeat_last_week"

OUTPUT_SCHEMA = ("product_id BIGINT, origin_date DATE, split STRING, step INT, target_date DATE, "
                 "actual DOUBLE, prediction DOUBLE, model STRING")


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


class TinyLSTM:
    """A single-layer LSTM with a dense head, trained by backpropagation through time."""

    def __init__(self, units: int, outputs: int, seed: int):
        rng = np.random.default_rng(seed)
        h = units
        lim_x = np.sqrt(6.0 / (1 + 4 * h))
        self.wx = rng.uniform(-lim_x, lim_x, (1, 4 * h))
        q, _ = np.linalg.qr(rng.normal(size=(4 * h, h)))
        self.wh = q.T.copy()
        self.b = np.zeros(4 * h)
        self.b[h:2 * h] = 1.0  # forget-gate bias starts open
        lim_d = np.sqrt(6.0 / (h + outputs))
        self.wd = rng.uniform(-lim_d, lim_d, (h, outputs))
        self.bd = np.zeros(outputs)
        self.units = h

    def params(self):
        return [self.wx, self.wh, self.b, self.wd, self.bd]

    def forward(self, x):
        """x: (batch, time) -> predictions (batch, outputs) and the cache for backward."""
        n, steps = x.shape
        h = np.zeros((n, self.units))
        c = np.zeros((n, self.units))
        cache = []
        u = self.units
        for t in range(steps):
            z = x[:, t:t + 1] @ self.wx + h @ self.wh + self.b
            i, f, g, o = (_sigmoid(z[:, :u]), _sigmoid(z[:, u:2 * u]), np.tanh(z[:, 2 * u:3 * u]),
                          _sigmoid(z[:, 3 * u:]))
            c_prev, h_prev = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            cache.append((x[:, t:t + 1], h_prev, c_prev, i, f, g, o, tc))
        return h @ self.wd + self.bd, (cache, h)

    def gradients(self, x, y):
        """Mean squared error and its gradients for a batch."""
        pred, (cache, h_last) = self.forward(x)
        n = x.shape[0]
        diff = pred - y
        loss = float(np.mean(diff ** 2))
        dy = 2.0 * diff / diff.size
        gwd = h_last.T @ dy
        gbd = dy.sum(axis=0)
        dh = dy @ self.wd.T
        dc = np.zeros((n, self.units))
        gwx = np.zeros_like(self.wx)
        gwh = np.zeros_like(self.wh)
        gb = np.zeros_like(self.b)
        for xt, h_prev, c_prev, i, f, g, o, tc in reversed(cache):
            do = dh * tc * o * (1 - o)
            dc = dc + dh * o * (1 - tc ** 2)
            di = dc * g * i * (1 - i)
            df = dc * c_prev * f * (1 - f)
            dg = dc * i * (1 - g ** 2)
            dz = np.concatenate([di, df, dg, do], axis=1)
            gwx += xt.T @ dz
            gwh += h_prev.T @ dz
            gb += dz.sum(axis=0)
            dh = dz @ self.wh.T
            dc = dc * f
        return loss, [gwx, gwh, gb, gwd, gbd]

    def fit(self, x, y, epochs: int, batch: int, lr: float, seed: int):
        rng = np.random.default_rng(seed)
        m = [np.zeros_like(p) for p in self.params()]
        v = [np.zeros_like(p) for p in self.params()]
        b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for s in range(0, len(x), batch):
                idx = order[s:s + batch]
                _, grads = self.gradients(x[idx], y[idx])
                step += 1
                for p, g, mi, vi in zip(self.params(), grads, m, v):
                    mi *= b1
                    mi += (1 - b1) * g
                    vi *= b2
                    vi += (1 - b2) * g * g
                    p -= lr * (mi / (1 - b1 ** step)) / (np.sqrt(vi / (1 - b2 ** step)) + eps)
        return self

    def predict(self, x):
        return self.forward(x)[0]


def _forecaster(units: int, epochs: int, batch: int, lr: float, train_fraction: float, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates().sort_values("date")
        values = pdf["demand"].to_numpy(dtype=float)
        dates = pdf["date"].to_numpy()
        pid = int(pdf["product_id"].iloc[0])
        n = len(values)
        if n < WINDOW:
            return pd.DataFrame(columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])
        m = max(n - WINDOW - HORIZON + 1, 0)
        origins = np.arange(WINDOW - 1, WINDOW - 1 + m)
        x = np.stack([values[i - WINDOW + 1:i + 1] for i in origins]) if m else np.empty((0, WINDOW))
        y = np.stack([values[i + 1:i + 1 + HORIZON] for i in origins]) if m else np.empty((0, HORIZON))
        n_train = int(np.floor(m * train_fraction))
        scale = float(np.mean(values[:origins[n_train - 1] + 1])) if n_train > 0 else 1.0
        scale = scale if scale > 0 else 1.0
        if n_train > 0:
            model = TinyLSTM(units, HORIZON, seed + pid % 100003)
            model.fit(x[:n_train] / scale, y[:n_train] / scale, epochs, batch, lr, seed + pid % 100003)
            name = MODEL_NAME
        else:
            name = NAIVE_MODEL
        tests = m - n_train
        ends = np.append(origins[n_train:], n - 1)
        inputs = np.concatenate([x[n_train:], values[-WINDOW:][None, :]])
        # Without training samples the last week repeats; an untrained network knows nothing.
        forecast = model.predict(inputs / scale) * scale if n_train > 0 else inputs[:, -HORIZON:]
        steps = np.tile(np.arange(1, HORIZON + 1), tests + 1)
        last = pd.Timestamp(dates[-1])
        ahead = [(last + pd.Timedelta(days=s)).date() for s in range(1, HORIZON + 1)]
        return pd.DataFrame({
            "product_id": pid, "origin_date": np.repeat(dates[ends], HORIZON),
            "split": np.repeat(["test"] * tests + ["future"], HORIZON), "step": steps,
            "target_date": [*dates[(origins[n_train:, None] + np.arange(1, HORIZON + 1)).ravel()], *ahead],
            "actual": np.append(y[n_train:].ravel(), np.full(HORIZON, np.nan)),
            "prediction": forecast.ravel(), "model": name})
    return run


def sequence_forecast(days: DataFrame, units: int = 32, epochs: int = 10, batch: int = 32,
                      lr: float = 1e-3, train_fraction: float = 0.85, seed: int = 42,
                      key: str = "product_id") -> DataFrame:
    """LSTM forecasts per product for its test samples and the week after its last day.

    Same sample and split rules as the forest: windows of 30 days with the 7 that follow,
    the first floor(0.85 m) samples train.
    """
    series = days.select(F.col(key).alias("product_id"), "date", "demand")
    return series.groupBy("product_id").applyInPandas(
        _forecaster(units, epochs, batch, lr, train_fraction, seed), OUTPUT_SCHEMA)
