"""Jobs: functions of (spark, tables_dir) that read the tables and run an operator."""

from __future__ import annotations

import inspect
from collections.abc import Callable
