"""Paths of the collector host trees, built and parsed as column expressions.

Layouts, below a root such as ``/srv``:

* ``<root>/<host>/collector/<process>/<feed>/<yyyyMMdd>.txt`` usage files
* ``<root>/<host>/upload/<job>/<feed>/<yyyyMMdd>.txt`` daily deliveries
* ``<root>/<host>/jobrunner/logs/<job_id>/<name>.xml`` job runner logs
* ``<root>/<host>/jobfiles/<name>.xml`` job definitions
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.periods import parse_date_strict

DEFAULT_ROOT = "/srv"


def plain_path(uri: Column) -> Column:
    """The path of a file URI as Spark's readers report it, without scheme and
    host and with its ``%`` escapes undone."""
    path = F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def path_components(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """Components of ``path`` below ``root`` (split on ``/``, empty ones kept),
    or null when ``path`` is not below ``root``. Splitting once and comparing
    components keeps the parsers inside whole-stage codegen, with no regular
    expression per part."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.split(path.substr(len(prefix) + 1, 1 << 30), "/"))


def _shaped(path: Column, root: str, size: int, fixed: dict[int, str],
            components: Column | None = None) -> tuple[Column, Column]:
    """``(parts, ok)``: ``ok`` holds when the path has exactly ``size``
    non-empty components below the root and ``fixed`` components equal their
    given names. ``components`` may give the split already made."""
    parts = path_components(path, root) if components is None else components
    ok = (F.size(parts) == size) & ~F.array_contains(parts, F.lit(""))
    for index, name in fixed.items():
        ok = ok & (F.get(parts, index) == F.lit(name))
    return parts, F.coalesce(ok, F.lit(False))


def host_of(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The host folder directly below the root, or null."""
    return F.nullif(F.get(path_components(path, root), 0), F.lit(""))


def area_parts(path: Column, area: str | None, root: str = DEFAULT_ROOT,
               components: Column | None = None) -> dict[str, Column]:
    """Parts of ``<root>/<host>/<area>/<process>/<feed>/<name>``; nulls if the
    path has another shape. ``area`` None accepts any area; ``components``
    may give ``path_components(path, root)`` already computed."""
    parts, ok = _shaped(path, root, 5, {} if area is None else {1: area}, components)

    def part(i: int) -> Column:
        return F.when(ok, F.get(parts, i))

    name = part(4)
    return {
        "host": part(0),
        "area": part(1),
        "process": part(2),
        "feed": part(3),
        "name": name,
        "log_date": day_of_file_name(name),
    }


def day_of_file_name(name: Column) -> Column:
    """The date of a ``yyyyMMdd.txt`` file name; null for other names or
    impossible dates."""
    return F.when(name.rlike(r"^\d{8}\.txt$"),
                  parse_date_strict(F.substring(name, 1, 8), "yyyyMMdd"))


def feed_dir_parts(path: Column, area: str, root: str = DEFAULT_ROOT) -> dict[str, Column]:
    """Parts of a feed directory ``<root>/<host>/<area>/<process>/<feed>``."""
    parts, ok = _shaped(path, root, 4, {1: area})
    return {
        "host": F.when(ok, F.get(parts, 0)),
        "process": F.when(ok, F.get(parts, 2)),
        "feed": F.when(ok, F.get(parts, 3)),
    }


def area_dir(host: Column, area: str, process: Column, root: str = DEFAULT_ROOT) -> Column:
    """``<root>/<host>/<area>/<process>``."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), host, F.lit(area), process)


def feed_dir(host: Column, area: str, process: Column, feed: Column,
             root: str = DEFAULT_ROOT) -> Column:
    """``<root>/<host>/<area>/<process>/<feed>``."""
    return F.concat_ws("/", area_dir(host, area, process, root), feed)


def day_file(directory: Column, day: Column) -> Column:
    """``<directory>/<yyyyMMdd>.txt``."""
    return F.concat(directory, F.lit("/"), F.date_format(day, "yyyyMMdd"), F.lit(".txt"))


def job_log_parts(path: Column, root: str = DEFAULT_ROOT) -> dict[str, Column]:
    """Host, job id and file name of ``<root>/<host>/jobrunner/logs/<job_id>/<name>``."""
    parts, ok = _shaped(path, root, 5, {1: "jobrunner", 2: "logs"})
    return {
        "host": F.when(ok, F.get(parts, 0)),
        "job_id": F.when(ok, F.get(parts, 3)),
        "name": F.when(ok, F.get(parts, 4)),
    }


def job_log_dir_parts(path: Column, root: str = DEFAULT_ROOT) -> dict[str, Column]:
    """Host and job id of a log directory ``<root>/<host>/jobrunner/logs/<job_id>``."""
    parts, ok = _shaped(path, root, 4, {1: "jobrunner", 2: "logs"})
    return {
        "host": F.when(ok, F.get(parts, 0)),
        "job_id": F.when(ok, F.get(parts, 3)),
    }


def job_log_dir(host: Column, job_id: Column, root: str = DEFAULT_ROOT) -> Column:
    """``<root>/<host>/jobrunner/logs/<job_id>``."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), host, F.lit("jobrunner"), F.lit("logs"), job_id)


def name_of(path: Column) -> Column:
    """The last component of ``path``."""
    return F.substring_index(path, "/", -1)
