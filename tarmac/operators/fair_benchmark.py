"""A comparison of carriers that allows for where and when they fly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import usable

FACTORS = ["carrier", "origin", "month"]
#: eigenvalues below this, of a matrix whose largest is at most 3, count as zero
NOTHING = 1e-12


def _effects(pairs: list, places: dict[tuple[str, object], int]) -> tuple[np.ndarray, np.ndarray]:
    """The normal equations of the three effects: how often values meet, and the summed delay of each value."""
    together = np.zeros((len(places), len(places)))
    delay = np.zeros(len(places))
    for row in pairs:
        known = [places[f, row[f]] for f in FACTORS if not row[f"no_{f}"]]
        if len(known) == 1:
            together[known[0], known[0]] = row["flights"]
            delay[known[0]] = row["delay"]
        else:
            together[known[0], known[1]] = together[known[1], known[0]] = row["flights"]
    return together, delay


def fair_carrier_benchmark(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, mean departure delay, and that mean had the carrier flown everyone's flights.

    A flight's delay is taken as the sum of an effect of its carrier, one of its origin and one of
    its month of year, fitted by least squares over all current flights that have both delays and the
    cancelled flag. ``adjusted_dep_delay`` is null where the flights do not tell a carrier's effect from
    the others', for example if no one else uses its airports.

    Least squares needs only how many flights each two values share and the summed delay of each. Spark
    adds those up in one pass; the driver gets one row per pair of a carrier, an airport and a month,
    whatever the number of flights, and solves for the effects.
    """
    used = flights.where(usable("dep_delay", "arr_delay", F.col("cancelled")))
    cells = used.groupBy("carrier", "origin", F.month("fl_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum("dep_delay").alias("d"))
    sets = [[f] for f in FACTORS] + [[a, b] for i, a in enumerate(FACTORS) for b in FACTORS[i + 1 :]]
    pairs = cells.groupingSets(sets, *FACTORS).agg(
        *(F.grouping(f).alias(f"no_{f}") for f in FACTORS), F.sum("n").alias("flights"), F.sum("d").alias("delay")).collect()
    values = sorted((f, row[f]) for row in pairs for f in FACTORS if [row[f"no_{g}"] for g in FACTORS] == [g != f for g in FACTORS])
    schema = "carrier string, flights long, avg_dep_delay double, adjusted_dep_delay double"
    if not values:
        return flights.sparkSession.createDataFrame([], schema)
    places = {value: place for place, value in enumerate(values)}
    together, delay = _effects(pairs, places)

    scale = np.diag(together) ** -0.5
    size, axes = np.linalg.eigh(together * np.outer(scale, scale))
    real = size > NOTHING
    effects = scale * (axes[:, real] @ ((axes[:, real].T @ (scale * delay)) / size[real]))
    total = sum(together[places[v], places[v]] for v in values if v[0] == "carrier")
    rows = []
    for factor, carrier in values:
        if factor != "carrier":
            continue
        place = places[factor, carrier]
        mix = np.array([float(v[1] == carrier) if v[0] == "carrier" else together[i, i] / total for i, v in enumerate(values)])
        open_part = axes[:, ~real].T @ (scale * mix)
        determined = np.abs(open_part).max(initial=0) <= 1e-9 * np.linalg.norm(scale * mix)
        count = together[place, place]
        rows.append((carrier, int(count), float(delay[place] / count), float(mix @ effects) if determined else None))
    return flights.sparkSession.createDataFrame(rows, schema)
