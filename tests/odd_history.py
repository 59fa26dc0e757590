"""A small synthetic labelled history with the edge cases that the model jobs must handle."""

from datetime import date, timedelta

import numpy as np

FIRST_DAY = date(2023, 11, 1)
N_DAYS = 130


def generate_edge_case_history() -> list[dict]:
    """Generate daily records per area that cover the edge cases.

    Eight areas include date gaps, NaNs and invalid labels, two have identical histories with no measures, and one has
    too few days for shock features.
    """
    rng = np.random.default_rng(7)
    days = [FIRST_DAY + timedelta(offset) for offset in range(N_DAYS)]
    records = [
        {"area_id": area, "fecha": day, **_generate_measures(rng)}
        for area in range(8)
        for day in days[3 * area :]
        if area == 0 or rng.random() > 0.05
    ]
    for record, label in zip(records[N_DAYS::40], [None, "alto", "", " BAJO"] * 5):
        record["nivel_riesgo"] = label
    label_only_records = [
        {"area_id": area, "fecha": day, "nivel_riesgo": "BAJO"}
        for area in (-1, 2**40)
        for day in days
    ]
    return (
        records
        + label_only_records
        + [
            {"area_id": 99, "fecha": day, **_generate_measures(rng)}
            for day in days[-5:]
        ]
    )


def _generate_measures(rng: np.random.Generator) -> dict:
    events = int(rng.integers(20, 120))
    news = int(rng.integers(1, 300))
    explosions = int(rng.binomial(events, 0.3))
    advisories = int(rng.poisson(0.2))
    severity = int(rng.integers(1, 6)) if rng.random() < 0.16 else 0
    risk_level = (
        "ALTO"
        if severity >= 4
        else "MEDIO" if severity or advisories or explosions > 35 else "BAJO"
    )
    return {
        "acled_region_n_eventos": events,
        "acled_region_n_violentos": explosions + int(rng.poisson(5)),
        "acled_region_n_explosions": explosions,
        "acled_region_fatalities": int(rng.geometric(0.05)),
        "acled_hormuz_n_eventos": 1,
        "gdelt_n_eventos": news,
        "gdelt_n_conflicto": news // 40,
        "gdelt_goldstein_mean": float("nan") if rng.random() < 0.1 else rng.normal(),
        "gdelt_goldstein_min": -10 * rng.random(),
        "maritime_n_incidentes": int(severity > 0) or None,
        "maritime_severidad_max": severity or None,
        "maritime_severidad_sum": severity or None,
        "ukmto_n_incidentes": advisories or None,
        "nivel_riesgo": "MEDIO" if rng.random() < 0.03 else risk_level,
    }
