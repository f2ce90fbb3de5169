"""Resolve and validate step declarations extracted from source code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import is_blank, is_true, matches

# Supported declaration kinds, and the options allowed in a map declaration.
SPEC_KINDS = ("string", "map", "built", "computed")
OPTIONS = ("name", "max-attempts", "retry-interval", "backoff-rate", "retry?")

SEVERITIES = {
    "invalid-step": "error",
    "invalid-step-option": "warning",
    "empty-step-body": "warning",
}

_INTEGER_PATTERN = "[+-]?[0-9]+"
_FLOAT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _has_spec_kind(*kinds: str) -> Column:
    return F.col("spec_kind").isin(*kinds)


def _option_entries() -> Column:
    return F.when(_has_spec_kind("map"), F.col("options"))


def _last_option_entry(option: str) -> Column:
    return F.try_element_at(
        F.filter(_option_entries(), lambda entry: entry["opt"] == option), F.lit(-1)
    )


def _is_kind(entry: Column, *kinds: str) -> Column:
    return is_true(entry["kind"].isin(*kinds))


def _integer_text(entry: Column, kind: str) -> Column:
    """Return the entry's literal as a string if it has the given kind and is a valid integer, otherwise null."""
    return F.when(
        _is_kind(entry, kind) & matches(entry["literal"], _INTEGER_PATTERN),
        entry["literal"],
    )


def _parse_number(entry: Column) -> Column:
    is_float = _is_kind(entry, "float") & matches(entry["literal"], _FLOAT_PATTERN)
    return (
        F.when(is_float, entry["literal"])
        .otherwise(_integer_text(entry, "integer"))
        .try_cast("double")
    )


def resolve_step_options(specs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Resolve each declaration's step name and retry settings.

    ``outcome`` is ``ok``, ``rejected`` if there is no usable name, or ``unknown`` if the name is computed
    at runtime. If an option is repeated, its last entry takes precedence. Unknown options are ignored.
    """
    name_entry = _last_option_entry("name")
    attempts_entry = _last_option_entry("max-attempts")
    step_name = F.when(_has_spec_kind("string", "built"), F.col("name")).when(
        _is_kind(name_entry, "string"), name_entry["literal"]
    )
    outcome = (
        F.when(_has_spec_kind("computed") | _is_kind(name_entry, "computed"), "unknown")
        .when(is_blank(step_name), "rejected")
        .otherwise("ok")
    )
    uses_default_attempts = _has_spec_kind("string", "map") & attempts_entry.isNull()
    settings = {
        "step_name": step_name,
        "max_attempts": F.when(uses_default_attempts, 1).otherwise(
            _integer_text(attempts_entry, "integer").try_cast("long")
        ),
        "retry_interval_ms": _integer_text(
            _last_option_entry("retry-interval"), "duration"
        ).try_cast("long"),
        "backoff_rate": _parse_number(_last_option_entry("backoff-rate")),
    }
    effective_settings = (
        F.when(F.col("outcome") == "ok", value).alias(name)
        for name, value in settings.items()
    )
    return specs.withColumn("outcome", outcome).select(
        "call_id", "outcome", *effective_settings, *extra_cols
    )


def compute_attempt_limits(specs: DataFrame) -> DataFrame:
    """Return the number of ``declarations`` and the highest ``max_attempts`` per workflow, release and step name.

    ``max_attempts`` is null if any declaration's limit is not a plain integer (digits with an optional minus sign).
    """
    has_no_plus_sign = ~is_true(
        _last_option_entry("max-attempts")["literal"].startswith("+")
    )
    resolved = resolve_step_options(
        specs, "workflow_key", "app_version", has_no_plus_sign.alias("is_plain")
    )
    all_limits_known = F.bool_and(F.isnotnull("max_attempts") & F.col("is_plain"))
    return (
        resolved.filter(F.col("outcome") == "ok")
        .groupBy(
            "workflow_key", "app_version", F.col("step_name").alias("function_name")
        )
        .agg(
            F.count("*").alias("declarations"),
            F.when(all_limits_known, F.max("max_attempts")).alias("max_attempts"),
        )
    )


def step_spec_findings(specs: DataFrame) -> DataFrame:
    """Return one row per rule violation. ``option_index`` is the entry's position, or -1 for the call itself."""

    def make_finding(index: Column, rule: Column) -> Column:
        return F.struct(index.alias("option_index"), rule.alias("rule_name"))

    def validate_entry(entry: Column, index: Column) -> Column:
        option = entry["opt"]
        is_literal = ~_is_kind(entry, "computed")
        is_invalid_name = (
            (option == "name")
            & is_literal
            & (~_is_kind(entry, "string") | is_blank(entry["literal"]))
        )
        is_positive_integer = is_true(
            _integer_text(entry, "integer").try_cast("double") > 0
        )
        is_invalid_option = (
            ~option.isin(*OPTIONS)
            | ((option == "max-attempts") & is_literal & ~is_positive_integer)
            | (
                (option == "backoff-rate")
                & ~_is_kind(entry, "computed", "integer", "float")
            )
            | ((option == "retry-interval") & _is_kind(entry, "integer", "float"))
        )
        return make_finding(
            index,
            F.when(is_invalid_name, "invalid-step").when(
                is_invalid_option, "invalid-step-option"
            ),
        )

    is_invalid_call = (
        ~_has_spec_kind(*SPEC_KINDS)
        | (_has_spec_kind("string") & is_blank("name"))
        | (_has_spec_kind("map") & _last_option_entry("name").isNull())
    )
    call_findings = F.array(
        make_finding(F.lit(-1), F.when(is_invalid_call, "invalid-step")),
        make_finding(F.lit(-1), F.when(F.col("body_size") == 0, "empty-step-body")),
    )
    findings = F.concat(
        call_findings,
        F.coalesce(F.transform(_option_entries(), validate_entry), F.array()),
    )
    severity_by_rule = F.create_map(
        *(F.lit(text) for pair in SEVERITIES.items() for text in pair)
    )
    return (
        specs.select("call_id", F.inline(findings))
        .filter(F.isnotnull("rule_name"))
        .withColumn("severity", severity_by_rule[F.col("rule_name")])
    )
