"""Job registry: public ``milepost.plans`` functions with the signature ``(spark, data_dir, ...) -> DataFrame``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost import plans


@dataclass(frozen=True)
class Job:
    function: Callable[..., DataFrame]

    @property
    def subject(self) -> str:
        return self.function.__module__.split(".")[2]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.function).partition("\n")[0]

    @property
    def parameters(self) -> list[str]:
        """The job's parameter names, excluding ``spark`` and ``data_dir``."""
        return list(inspect.signature(self.function).parameters)[2:]


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs[name] = Job(function)
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
