"""Read load-test specifications from YAML or JSON files."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import utc_now
from wakeline.schemas import LOAD_JOB, LOAD_SOURCE, LOAD_WORKER, to_ddl
from wakeline.sources.files import read_file


def read_job_spec(spark: SparkSession, path: str, job_id: int = 1) -> DataFrame:
    """Read a job spec as one ``load_jobs`` row with ``submitted_at`` set to now. Unknown settings are ignored."""
    spec = _parse_spec(read_file(spark, path), is_json=path.endswith(".json"))
    if not isinstance(spec, Mapping):
        raise ValueError(f"{path} is not a mapping of settings")
    job = {
        **_cast_settings(spec, LOAD_JOB),
        "job_id": job_id,
        "submitted_at": utc_now(),
        "source_config": _cast_settings(spec.get("source"), LOAD_SOURCE),
        "workers": [
            _cast_settings(worker, LOAD_WORKER) for worker in spec.get("workers") or []
        ],
    }
    return spark.createDataFrame([job], to_ddl(LOAD_JOB))


def _parse_spec(content: bytes, is_json: bool) -> object:
    if is_json:
        return json.loads(content)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML needs the pyyaml package; JSON specifications need nothing"
        ) from error
    return yaml.safe_load(content)


def _cast_settings(
    settings: Mapping | None, field_types: Mapping[str, str]
) -> dict | None:
    """Cast known scalar settings to their column types, e.g. an unquoted ``false`` or ``2.6`` to a string."""
    if settings is None:
        return None
    typed_settings = {}
    for name, value in settings.items():
        if value is not None and field_types.get(name) == "string":
            typed_settings[name] = (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
        elif value is not None and field_types.get(name) in ("int", "bigint"):
            typed_settings[name] = int(value)
    return typed_settings
