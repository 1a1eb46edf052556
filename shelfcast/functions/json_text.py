"""Strict parsers for JSON documents whose keys are not known in advance.

Spark's built-in JSON functions either reject duplicate keys or accept trailing text, conflate strings with other
types and reformat numbers. Since JSON of bounded depth is a regular language, typical settings are validated and
parsed with regular expressions in the JVM. Only the remaining documents fall back to Python's parser in a pandas UDF.
"""

import json
import re
from collections.abc import Callable
from typing import NoReturn

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    flatten,
    format_string,
    from_json,
    get,
    length,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

# The section of a run's settings that holds one group of parameters per model.
MODELS_SECTION = "Modelos"

PARAM_ENTRIES_SCHEMA = (
    "array<struct<section_name string, param_key string, param_value string>>"
)

# JSON grammar. The string pattern excludes escaped surrogates, which are only valid in pairs.
WHITESPACE_PATTERN = r"[ \t\n\r]*+"
STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4})*+"'
)
SCALAR_PATTERN = rf"(?:{STRING_PATTERN}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"

# Matches a string (captured as group 1) or whitespace outside a string.
STRING_OR_WHITESPACE_PATTERN = r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]++'


def _build_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}{WHITESPACE_PATTERN}(?:{item}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?!\{closing})|(?=\{closing})))*+\{closing}"


def _build_value_pattern(object_depth: int) -> str:
    """Build a regex for a scalar, an array of scalars, or such values nested in up to `object_depth` object levels."""
    leaf_pattern = (
        f"{SCALAR_PATTERN}|{_build_container_pattern('[', SCALAR_PATTERN, ']')}"
    )
    return (
        f"(?:{leaf_pattern}|{_build_object_pattern(object_depth)})"
        if object_depth
        else f"(?:{leaf_pattern})"
    )


def _build_object_pattern(depth: int) -> str:
    return _build_container_pattern(
        "{",
        f"{STRING_PATTERN}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{_build_value_pattern(depth - 1)}",
        "}",
    )


def parameter_entries(settings: Column) -> Column:
    """Flatten a run's JSON settings into an array of (`section_name`, `param_key`, `param_value`), or null if invalid.

    Strings are decoded, and other values are kept as minified JSON. For duplicate keys, the last value is kept.
    """

    @pandas_udf(PARAM_ENTRIES_SCHEMA)
    def parse_parameters_udf(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(_parameters, na_action="ignore")

    is_simple = settings.rlike(
        rf"\A{WHITESPACE_PATTERN}{_build_object_pattern(3)}{WHITESPACE_PATTERN}\z"
    )
    fallback_entries = parse_parameters_udf(when(~is_simple, settings))
    return when(is_simple, _parse_simple_parameters(settings)).otherwise(
        fallback_entries
    )


def description_entries(body: Column) -> Column:
    """Parse a JSON object of strings or nulls into an array of (`column_name`, `description`); other input is null."""

    @pandas_udf("array<struct<column_name string, description string>>")
    def parse_descriptions_udf(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(_parse_descriptions)

    return parse_descriptions_udf(body)


def _parse_simple_parameters(settings: Column) -> Column:
    def parse_group(section: Column, prefix: Column, group: Column) -> Column:
        def build_entry(name: Column, text: Column) -> Column:
            value = when(text.startswith('"'), _decode_json_string(text)).when(
                text != "null", text
            )
            key = concat(prefix, name)
            return array(
                struct(
                    section.alias("section_name"),
                    key.alias("param_key"),
                    value.alias("param_value"),
                )
            )

        return _flat_map_members(group, build_entry)

    def parse_section(section: Column, content: Column) -> Column:
        model_entries = _flat_map_members(
            content,
            lambda name, group: parse_group(
                section, format_string("model_%s_", name), group
            ),
        )
        return when(section == MODELS_SECTION, model_entries).otherwise(
            parse_group(section, lit(""), content)
        )

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = F.filter(
            acc,
            lambda x: (x.section_name != entry.section_name)
            | (x.param_key != entry.param_key),
        )
        return array_append(other_entries, entry)

    entries = _flat_map_members(
        regexp_replace(settings, STRING_OR_WHITESPACE_PATTERN, "$1"), parse_section
    )
    return aggregate(entries, array().cast(PARAM_ENTRIES_SCHEMA), upsert_entry)


def _flat_map_members(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Flat-map `func` over the name and raw JSON value of each member of a minified object.

    Non-object values yield no entries.
    """
    members = regexp_extract_all(
        text, lit(rf"\G[{{,]({STRING_PATTERN}:{_build_value_pattern(2)})"), 1
    )

    def map_member(member: Column) -> Column:
        name = regexp_extract(member, STRING_PATTERN, 0)
        return func(_decode_json_string(name), substr(member, length(name) + 2))

    return flatten(transform(members, map_member))


def _decode_json_string(string: Column) -> Column:
    unescaped = get(from_json(concat(lit("["), string, lit("]")), "array<string>"), 0)
    return when(string.contains("\\"), unescaped).otherwise(
        substr(string, lit(2), length(string) - 2)
    )


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _minify_json_object(text: str | None) -> str | None:
    """Strip the whitespace between tokens, or return None if the input is not a valid JSON object."""
    try:
        is_object = isinstance(
            json.loads(text or "", parse_int=str, parse_constant=_reject_json_constant),
            dict,
        )
    except (ValueError, RecursionError):
        return None
    return re.sub(STRING_OR_WHITESPACE_PATTERN, r"\1", text) if is_object else None


def _parse_members(minified: str) -> list[tuple[str, str]]:
    """Return the name and raw JSON value of each member of a minified object, including duplicate keys.

    Non-object values yield an empty list.
    """
    decoder = json.JSONDecoder(parse_int=str)
    members = []
    end = 0
    while minified.startswith(('{"', ',"'), end):
        colon_idx = decoder.raw_decode(minified, end + 1)[1]
        name = _decode_json_value(minified[end + 1 : colon_idx])
        end = decoder.raw_decode(minified, colon_idx + 1)[1]
        members.append((name, minified[colon_idx + 1 : end]))
    return members


def _decode_json_value(value: str) -> str | None:
    """Decode a JSON string, map null to None, and return other values unchanged. Unpaired surrogates become '?'."""
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value


def _parameters(text: str | None) -> list[tuple[str, str, str | None]] | None:
    minified, params = _minify_json_object(text), {}
    if minified is None:
        return None
    for section, content in _parse_members(minified):
        groups = [("", content)]
        if section == MODELS_SECTION:
            groups = [
                (f"model_{model}_", group) for model, group in _parse_members(content)
            ]
        for prefix, group in groups:
            params |= {
                (section, prefix + name): _decode_json_value(value)
                for name, value in _parse_members(group)
            }
    return [(*key, value) for key, value in params.items()]


def _parse_descriptions(text: str | None) -> list[tuple[str, str | None]] | None:
    minified = _minify_json_object(text)
    if minified is None or not all(
        value.startswith(('"', "null")) for _, value in _parse_members(minified)
    ):
        return None
    return [
        (name, _decode_json_value(value))
        for name, value in dict(_parse_members(minified)).items()
    ]
