"""Thresholds and Spanish labels used to classify report metrics.

Dashboards filter on the labels, so their exact text is part of the interface.
"""

from collections.abc import Callable, Iterable
from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstore.sources.definitions import sql_text

ThresholdRule = tuple[Callable[[Column, float], Column], float, str]

_SQL_OPERATORS = {lt: "<", le: "<=", gt: ">", ge: ">="}


def first_match(cases: Iterable[tuple[Column, str]], otherwise: str | None) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(otherwise)
    )


def first_match_sql(cases: Iterable[tuple[str, str]], otherwise: str | None) -> str:
    """Build the SQL CASE equivalent of `first_match`, for use in view definitions."""
    branches = " ".join(
        f"WHEN {condition} THEN {sql_text(label)}" for condition, label in cases
    )
    return f"CASE {branches} ELSE {sql_text(otherwise) if otherwise else 'NULL'} END"


class ThresholdScale:
    """Labels a value using the first matching (operator, threshold, label) rule."""

    def __init__(self, *rules: ThresholdRule, otherwise: str | None):
        self._steps, self._otherwise = rules, otherwise

    def __call__(self, value: Column | str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        cases = ((op(value, threshold), label) for op, threshold, label in self._steps)
        return first_match(cases, self._otherwise)

    def sql(self, value: str) -> str:
        """Build a SQL CASE expression that applies the rules to `value`."""
        cases = (
            (f"{value} {_SQL_OPERATORS[op]} {threshold}", label)
            for op, threshold, label in self._steps
        )
        return first_match_sql(cases, self._otherwise)


# Energy per square metre relative to the monthly average, with narrow and wide bands.
performance = ThresholdScale(
    (lt, 0.95, "🟢 Excelente"),
    (lt, 1.05, "🟡 Normal"),
    otherwise="🔴 Ineficiente",
)
performance_category = ThresholdScale(
    (lt, 0.90, "🟢 Excelente (<10% del promedio)"),
    (lt, 1.10, "🟡 Normal (±10% del promedio)"),
    otherwise="🔴 Ineficiente (>10% del promedio)",
)

# Monthly kWh per square metre.
efficiency_category = ThresholdScale(
    (lt, 30, "Excelente"),
    (lt, 40, "Bueno"),
    (lt, 50, "Regular"),
    otherwise="Mejorable",
)

# Coefficient of performance.
cop_band = ThresholdScale(
    (ge, 3.5, "Eficiente"),
    (ge, 2.5, "Aceptable"),
    (lt, 2.5, "Ineficiente"),
    otherwise=None,
)

# Percentage of a month's readings that are out of range. "%d" stands for the hours out of range.
COMPLIANT_BELOW_PCT = 5
NEEDS_ATTENTION_ABOVE_PCT = 10
compliance_status = ThresholdScale(
    (lt, COMPLIANT_BELOW_PCT, "🟢 Excelente (<5%)"),
    (lt, NEEDS_ATTENTION_ABOVE_PCT, "🟡 Aceptable (5-10%)"),
    otherwise="🔴 Problema (>10%)",
)
product_risk = ThresholdScale(
    (gt, NEEDS_ATTENTION_ABOVE_PCT, "⚠️ Riesgo de pérdida de producto (%d horas)"),
    (gt, COMPLIANT_BELOW_PCT, "⚠️ Monitorear de cerca"),
    otherwise="✅ Control de temperatura adecuado",
)

# Percentage of out-of-range readings for a given hour of the day.
hour_status = ThresholdScale(
    (gt, 15, "🔴 Hora crítica"),
    (gt, 8, "🟡 Hora de atención"),
    otherwise="🟢 Normal",
)

# Deviation of the mean temperature from the target for a given hour of the day, in degrees.
temp_status = ThresholdScale((gt, 3, "🌡️ Desviación térmica"), otherwise="OK")

# Ratio of defrost time to compressor runtime.
EFFICIENT_DEFROST_BELOW = 0.1
WASTEFUL_DEFROST_ABOVE = 0.2
defrost_efficiency = ThresholdScale(
    (lt, EFFICIENT_DEFROST_BELOW, "🟢 Excelente (<0.1)"),
    (lt, WASTEFUL_DEFROST_ABOVE, "🟡 Normal (0.1-0.2)"),
    otherwise="🔴 Ineficiente (>0.2)",
)

# Defrost cycles per day and per week.
daily_defrost_frequency = ThresholdScale(
    (lt, 3, "⚠️ Pocos ciclos - Verificar"),
    (gt, 5, "⚠️ Muchos ciclos - Revisar programación"),
    otherwise="✅ Normal (3-5 ciclos/día)",
)
weekly_defrost_frequency = ThresholdScale(
    (lt, 21, "⚠️ Pocos ciclos - Verificar programación"),
    (gt, 35, "⚠️ Muchos ciclos - Optimizar frecuencia"),
    otherwise="✅ Frecuencia de descongelamiento adecuada (3-5 ciclos/día)",
)

# Defrost cycle duration in minutes.
defrost_duration = ThresholdScale(
    (lt, 15, "⚠️ Ciclos muy cortos - Puede ser inefectivo"),
    (gt, 30, "⚠️ Ciclos muy largos - Revisar programación"),
    otherwise="✅ Duración de ciclo adecuada (15-30 min)",
)

# Percentage of daily energy consumed during defrost.
defrost_energy_impact = ThresholdScale(
    (gt, 15, "🔴 Alto impacto energético (>15%)"),
    (gt, 10, "🟡 Impacto moderado (10-15%)"),
    otherwise="🟢 Impacto bajo (<10%)",
)

# Hourly count of readings with an alarm.
CRITICAL_ALARMS_ABOVE = 15
alarm_severity = ThresholdScale(
    (le, 0, "✅ Sin alarmas"),
    (le, 5, "⚠️ Alarmas menores"),
    (le, CRITICAL_ALARMS_ABOVE, "🟠 Alarmas moderadas"),
    otherwise="🔴 Alarmas críticas",
)

# Work shifts by hour of the day.
shift = ThresholdScale(
    (lt, 6, "Noche"),
    (le, 14, "Mañana"),
    (le, 22, "Tarde"),
    otherwise="Noche",
)

# Days of the week, starting on Sunday.
DAY_NAMES = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")

# Recommendation rules for a store-month, in priority order: KPI column, operator, threshold, label.
RECOMMENDATIONS = (
    ("alarm_count", gt, 5, "⚠️ Revisar sistema - Muchas alarmas"),
    ("temp_deviation_hours", gt, 10, "⚠️ Ajustar setpoint de temperatura"),
    ("compressor_cycles", gt, 100, "⚠️ Demasiados ciclos - Revisar control"),
    ("cop_estimated", lt, 2, "⚠️ COP bajo - Mantenimiento requerido"),
)

# An hour of the day is a peak if its power exceeds this multiple of the store's baseline.
PEAK_POWER_FACTOR = 1.2


def day_name_sql(date_expr: str) -> str:
    """Build a SQL expression for a date's Spanish weekday name."""
    return f"elt(dayofweek({date_expr}), {', '.join(map(sql_text, DAY_NAMES))})"


def recommendation() -> Column:
    """Return the highest-priority recommendation for a row of monthly KPIs."""
    cases = (
        (op(F.col(kpi), threshold), label)
        for kpi, op, threshold, label in RECOMMENDATIONS
    )
    return first_match(cases, "✅ Operación normal")


def consumption_pattern(power: Column, baseline_power: Column) -> Column:
    """Label an hour of the day as peak or normal consumption."""
    return first_match(
        [(power > baseline_power * PEAK_POWER_FACTOR, "⚡ Hora pico")], "Normal"
    )


def peer_category_sql(rank: str, value: str, mean: str, stddev: str) -> str:
    """Build a SQL expression that classifies a store against its peers; lower values are better."""
    cases = [
        (f"{rank} = 1", "🏆 Líder"),
        (f"{value} <= {mean}", "✅ Sobre el promedio"),
        (f"{value} <= {mean} + {stddev}", "⚠️ Bajo el promedio"),
    ]
    return first_match_sql(cases, "🔴 Requiere atención")


def primary_alarm_type_sql(
    high_temp: str, low_pressure: str, high_pressure: str
) -> str:
    """Build SQL for the alarm type with the highest count; ties go to the later argument."""
    max_count = f"greatest({high_temp}, {low_pressure}, {high_pressure})"
    cases = [
        (f"{high_pressure} = {max_count}", "Presión Alta"),
        (f"{low_pressure} = {max_count}", "Presión Baja"),
    ]
    return first_match_sql(cases, "Temperatura")


def anomaly_type(is_power_anomaly: Column) -> Column:
    """Label an anomalous reading by type; power takes precedence over temperature."""
    cases = [(is_power_anomaly, "⚠️ Anomalía de potencia")]
    return first_match(cases, "⚠️ Anomalía de temperatura")
