"""Band and label rules of the reports, with their thresholds as arguments.

The labels are the Russian texts the reports have always shown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade categories from the average score: excellent (exactly 5), good, satisfactory, poor.
GRADE_LABELS = ("Отличник", "Хорошист", "Троечник", "Двоечник")
# Stipend tiers from the same cuts: raised, regular, social only, none.
STIPEND_LABELS = ("Повышенная стипендия", "Обычная стипендия", "Только социальная стипендия", "Нет стипендии")
# Personal risk levels and their colours: needs a talk, at risk, normal.
RISK_LABELS = (("НУЖНА БЕСЕДА", "red"), ("В зоне риска", "yellow"), ("Норма", "green"))
# Advice bands for a questionnaire score: inclusive (min, max, text).
ADVICE_BANDS = (
    (1, 0, 15, "Все в порядке."),
    (2, 16, 30, "Рекомендуем отдых."),
    (3, 31, 100, "Высокий уровень стресса!"),
)


def score_band(score: Column, labels: tuple[str, str, str, str], top: float = 5.0,
               good: float = 4.0, fair: float = 3.0) -> Column:
    """First matching cut: ``= top`` exactly, ``>= good``, ``>= fair``, else the last label.

    A score above ``top`` is not ``= top`` and so lands in the second band.
    """
    return (F.when(score == F.lit(top), labels[0])
            .when(score >= F.lit(good), labels[1])
            .when(score >= F.lit(fair), labels[2])
            .otherwise(labels[3]))


def grade_category(score: Column) -> Column:
    return score_band(score, GRADE_LABELS)


def stipend_tier(score: Column) -> Column:
    return score_band(score, STIPEND_LABELS)


def risk_level(points: Column, talk: int = 31, risk: int = 16) -> tuple[Column, Column]:
    """(risk, colour) of a personal result: ``>= talk`` red, ``>= risk`` yellow, else green."""
    (l1, c1), (l2, c2), (l3, c3) = RISK_LABELS
    label = F.when(points >= talk, l1).when(points >= risk, l2).otherwise(l3)
    colour = F.when(points >= talk, c1).when(points >= risk, c2).otherwise(c3)
    return label, colour


def department_colour(mean: Column, red_above: float = 30.0, orange_above: float = 15.0) -> Column:
    """Chart colour of a department mean: ``> red_above`` red, ``> orange_above`` orange."""
    return F.when(mean > red_above, "red").when(mean > orange_above, "orange").otherwise("green")
