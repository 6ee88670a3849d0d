"""Config validation helpers whose error messages name the setting and the expected value."""

from collections.abc import Iterable, Mapping
from dataclasses import fields
from typing import Any, TypeVar

from hamsieve.errors import ConfigError

Settings = TypeVar("Settings")


def is_number(value: Any) -> bool:
    """Return whether `value` is an int or float, excluding booleans."""
    return isinstance(value, int | float) and not isinstance(value, bool)


def require(condition: bool, name: str, expected: str, value: Any) -> None:
    """Raise `ConfigError` unless `condition` is true."""
    if not condition:
        raise ConfigError(f"{name} must be {expected}, not {value!r}")


def require_count(
    name: str, value: Any, least: int = 1, most: int | None = None
) -> None:
    """Raise `ConfigError` unless `value` is an integer within the inclusive bounds."""
    require(
        type(value) is int and value >= least,
        name,
        f"a whole number from {least}",
        value,
    )
    require(most is None or value <= most, name, f"at most {most}", value)


def require_choice(name: str, value: Any, choices: Iterable[Any]) -> None:
    """Raise `ConfigError` unless `value` is one of `choices`."""
    choices = list(choices)
    require(value in choices, name, f"one of {choices}", value)


def require_mapping(name: str, value: Any) -> dict[str, Any]:
    """Return a dict copy of `value`, raising `ConfigError` if it is not a mapping."""
    require(isinstance(value, Mapping), name, "a group of named settings", value)
    return dict(value)


def from_mapping(settings_cls: type[Settings], name: str, values: Any) -> Settings:
    """Build a settings dataclass from a mapping, rejecting unknown keys as likely typos."""
    values = require_mapping(name, values)
    unknown_keys = sorted(
        values.keys() - {field.name for field in fields(settings_cls)}
    )
    if unknown_keys:
        raise ConfigError(f"unknown settings for {name}: {', '.join(unknown_keys)}")
    return settings_cls(**values)
