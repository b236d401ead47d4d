"""Settings persisted alongside a dataset so that later runs read and update it consistently.

Each setting is stored as an empty folder named ``name=value``, which rules out partial writes.
"""

from pyspark.sql import SparkSession

from forumlex.sources import paths

_SETTINGS_FOLDER = "_settings"


def read_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the settings saved for ``folder``, or an empty dict for a file or glob pattern."""
    if not paths.is_folder(spark, folder):
        return {}
    return dict(
        name.split("=", 1)
        for name in paths.list_folder(spark, f"{folder}/{_SETTINGS_FOLDER}")
    )


def record_or_validate_settings(
    spark: SparkSession, folder: str, **settings: object
) -> None:
    """Save new settings in ``folder``, raising ``ValueError`` if any conflict with saved values."""
    saved_settings = read_settings(spark, folder)
    for name, value in settings.items():
        if saved_settings.get(name, str(value)) != str(value):
            raise ValueError(
                f"{folder} was made with {name} = {saved_settings[name]}, not {value}"
            )
    for name in settings.keys() - saved_settings.keys():
        paths.create_folder(
            spark, f"{folder}/{_SETTINGS_FOLDER}/{name}={settings[name]}"
        )
