"""Tables that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

HOLDER = "quotaflow_worker_state"


def worker_state(key: Hashable, build: Callable[[], Any]) -> Any:
    """The value of ``build()``, made on the first call with this key in this process.

    The values hang on a module object of their own, so they outlive a task both
    when executors import this package and when its code is shipped by value.
    """
    holder = sys.modules.setdefault(HOLDER, ModuleType(HOLDER))
    values = holder.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = build()
    return values[key]
