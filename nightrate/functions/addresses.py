"""Dataset tags and artifact URIs: `name:latest`, `models:/NAME/SELECTOR`, `runs:/RUN/FOLDER`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_URI_SCHEME = "models:/"
RUN_URI_SCHEME = "runs:/"
MODEL_FOLDER_PREFIX = "random_forest_model_"

_MODEL_URI_PATTERN = rf"(?s)\A{MODEL_URI_SCHEME}(.*)/([^/]*)\z"


def parse_tag_name(tag: Column) -> Column:
    """Extract the dataset name from a tag: the text before the first colon."""
    return F.substring_index(tag, ":", 1)


def parse_tag_alias(tag: Column) -> Column:
    """Extract a tag's version alias (`latest` if there is no colon), normalizing `v007` to `v7`."""
    alias = F.coalesce(F.get(F.split(tag, ":", 2), 1), F.lit("latest"))
    return F.regexp_replace(alias, r"\Av0+(?=[0-9]+\z)", "v")


def build_model_uri(name: Column, selector: Column) -> Column:
    """Build the model registry URI for a version number, a stage or `latest`."""
    return F.concat(F.lit(MODEL_URI_SCHEME), name, F.lit("/"), selector.cast("string"))


def parse_model_uri(uri: Column) -> tuple[Column, Column]:
    """Return the model name and selector (`007` becomes `7`), or nulls for an invalid model URI."""
    valid_uri = F.when(uri.rlike(_MODEL_URI_PATTERN), uri)
    name, selector = (
        F.regexp_extract(valid_uri, _MODEL_URI_PATTERN, group) for group in (1, 2)
    )
    return name, F.regexp_replace(selector, r"\A0+(?=[0-9]+\z)", "")


def build_run_uri(run_id: Column, folder: Column) -> Column:
    """Build the URI of a training run's artifact folder."""
    return F.concat(F.lit(RUN_URI_SCHEME), run_id, F.lit("/"), folder)
