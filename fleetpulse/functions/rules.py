"""Engine rules as column expressions.

Rules take a role -> column mapping so the panel scheme of trip logs and the
core scheme of capture devices share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role mappings: which column plays coolant, speed, throttle, ...
PANEL_ROLES = {"rpm": "rpm", "speed": "speed_kmh", "coolant": "coolant_c", "tps": "tps_pct",
               "load": "engine_load", "iat": "iat_c", "fuel": "fuel_pct"}
CORE_ROLES = {"rpm": "rpm", "speed": "speed", "coolant": "coolant_temp", "tps": "tps"}

# Base rule codes, in the order they are checked and reported.
BASE_RULE_CODES = ["OVERHEAT", "RPM_SPEED_MISMATCH", "THROTTLE_IDLE"]

# Statuses.
NORMAL = "NORMAL"
ANOMALY = "ANOMALY"
ANOMALY_RULES = "ANOMALY (rules)"


def _role(roles: dict[str, str], name: str, missing: str | None) -> Column:
    col = roles.get(name)
    c = F.col(col) if col else F.lit(None).cast("double")
    if missing == "zero":
        return F.coalesce(c, F.lit(0.0))
    return c


def base_rules(roles: dict[str, str] = PANEL_ROLES, missing: str = "skip") -> list[tuple[str, Column]]:
    """(code, condition) of the three base rules, in order.

    ``missing="skip"``: a rule with a null operand does not fire (the condition
    is null, which ``when`` treats as false). ``missing="zero"``: absent values
    read as 0.
    """
    m = "zero" if missing == "zero" else None
    rpm, speed = _role(roles, "rpm", m), _role(roles, "speed", m)
    coolant, tps = _role(roles, "coolant", m), _role(roles, "tps", m)
    return [
        ("OVERHEAT", coolant > 110),
        ("RPM_SPEED_MISMATCH", (rpm > 4500) & (speed < 10)),
        ("THROTTLE_IDLE", (tps > 95) & (rpm < 900)),
    ]


def fired_codes(roles: dict[str, str] = PANEL_ROLES) -> Column:
    """Array of the base rule codes that fire, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in base_rules(roles)]))


def rule_notes(roles: dict[str, str] = PANEL_ROLES) -> Column:
    """Fired codes joined by '; ', empty string when none fires."""
    return F.concat_ws("; ", *[F.when(cond, F.lit(code)) for code, cond in base_rules(roles)])


def n_rules_fired(roles: dict[str, str] = PANEL_ROLES) -> Column:
    total = F.lit(0)
    for _, cond in base_rules(roles):
        total = total + F.when(cond, 1).otherwise(0)
    return total.cast("int")


def any_rule(roles: dict[str, str] = PANEL_ROLES) -> Column:
    out = F.lit(False)
    for _, cond in base_rules(roles):
        out = out | F.coalesce(cond, F.lit(False))
    return out


def last_rule_override(roles: dict[str, str] = PANEL_ROLES, missing: str = "skip") -> Column:
    """'ANOMALY: <code>' of the last base rule that fires, else null."""
    expr = F.lit(None).cast("string")
    for code, cond in base_rules(roles, missing):
        expr = F.when(cond, F.lit(f"{ANOMALY}: {code}")).otherwise(expr)
    return expr


def final_status(notes: Column, status: Column) -> Column:
    """Batch verdict: any rule note makes it a rules anomaly."""
    return F.when(F.length(notes) > 0, F.lit(ANOMALY_RULES)).otherwise(status)


def _neg1(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(-1.0))


def hard_condition(roles: dict[str, str] = PANEL_ROLES) -> Column:
    """Dashboard hard rules; nulls read as -1."""
    rpm, speed, coolant = _neg1(roles["rpm"]), _neg1(roles["speed"]), _neg1(roles["coolant"])
    tps, load = _neg1(roles["tps"]), _neg1(roles["load"])
    return ((coolant >= 115) | (rpm > 7800)
            | ((speed >= 60) & (rpm >= 0) & (rpm < 400))
            | ((speed >= 60) & ((tps >= 15) | (load >= 20)) & (rpm < 800)))


def critical_condition(roles: dict[str, str] = PANEL_ROLES) -> Column:
    """Conditions that confirm a model anomaly on the dashboard; nulls read as -1."""
    rpm, speed, coolant = _neg1(roles["rpm"]), _neg1(roles["speed"]), _neg1(roles["coolant"])
    tps, load, iat = _neg1(roles["tps"]), _neg1(roles["load"]), _neg1(roles["iat"])
    return ((coolant >= 100) | (rpm >= 6500) | (speed >= 180)
            | ((load >= 95) & (tps >= 60)) | ((iat >= 90) & (load >= 80)))


def gated_status(hard: Column, critical: Column, pred: Column | None) -> Column:
    """Hard rules force an anomaly; a model anomaly counts only when critical."""
    model_hit = F.lit(False) if pred is None else F.coalesce((pred == -1) & critical, F.lit(False))
    return F.when(hard | model_hit, F.lit(ANOMALY)).otherwise(F.lit(NORMAL))


# Finding codes of the dashboard explanation, in output order.
FINDING_CODES = ["INTAKE_HOT", "LOAD_SATURATED", "COOLANT_ZERO", "COOLANT_HOT",
                 "REVVING_STOPPED", "HOT_UNDER_LOAD", "REDLINE_MOVING", "REDLINE_STOPPED",
                 "FAST_THROTTLE_SHUT", "THROTTLE_NO_SPEED", "FUEL_LOW", "RPM_AT_CUTOFF",
                 "SPEED_NO_RPM"]


def findings(status: Column, roles: dict[str, str] = PANEL_ROLES) -> Column:
    """Ordered findings for anomalous rows (nulls read as 0), ['UNEXPLAINED']
    when none holds, ['ALL_NORMAL'] for normal rows."""
    def z(role: str) -> Column:
        return F.coalesce(F.col(roles[role]), F.lit(0.0))
    rpm, speed, coolant, tps = z("rpm"), z("speed"), z("coolant"), z("tps")
    load, iat, fuel = z("load"), z("iat"), z("fuel")
    conds = [
        iat >= 90,
        (load >= 95) & (rpm < 6500) & (speed < 180),
        (coolant == 0) & (rpm > 600),
        coolant >= 115,
        (rpm > 4000) & (speed < 5),
        (load > 80) & (coolant >= 110),
        (rpm >= 7800) & (speed >= 10),
        (rpm >= 7800) & (speed < 10),
        (speed > 200) & (tps >= 0) & (tps < 5),
        (tps > 70) & (speed < 10) & (rpm > 2000),
        (fuel > 0) & (fuel < 10),
        (rpm >= 7800) & (speed >= 5),
        (speed >= 60) & (rpm >= 0) & (rpm < 400),
    ]
    found = F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in zip(FINDING_CODES, conds)]))
    return (F.when(status != F.lit(ANOMALY), F.array(F.lit("ALL_NORMAL")))
            .when(F.size(found) == 0, F.array(F.lit("UNEXPLAINED")))
            .otherwise(found))
