"""Registry of streaming jobs that read from the plant's live table folders as new files are added."""

from collections.abc import Callable

from lotlens.sources.tables import PlantTables
from lotlens.streaming.entries import track_waits, track_stalls
from lotlens.streaming.exports import track_workbook_waits
from lotlens.streaming.gauges import (
    track_file_pressings,
    score_incoming_files,
    track_lot_capability,
)
from lotlens.streaming.jobs import StreamJob
from lotlens.streaming.logs import (
    clean_incoming_runs,
    track_first_runs,
    track_plating_hours,
    track_sessions,
)
from lotlens.streaming.saves import track_capability

# Each factory takes the plant's input tables and the folder for the job's checkpoint and output tables.
LIVE_JOBS: dict[str, Callable[[PlantTables, str], StreamJob]] = {
    "file_capability": lambda plant, folder: score_incoming_files(
        plant.arriving_gauge_files(), folder
    ),
    "lot_capability": lambda plant, folder: track_lot_capability(
        plant.arriving_gauge_files(), plant.products(), folder
    ),
    "capability_levels": lambda plant, folder: track_capability(
        plant.arriving_gauge_files(), folder
    ),
    "run_quality_join": lambda plant, folder: track_file_pressings(
        plant.arriving_gauge_files(), plant.arriving_log("lamination"), folder
    ),
    "clean_plating_log": lambda plant, folder: clean_incoming_runs(
        plant.arriving_log("plating"), plant.requests(), folder
    ),
    "first_run_upsert": lambda plant, folder: track_first_runs(
        plant.arriving_log("desmear"), folder
    ),
    "plating_hourly": lambda plant, folder: track_plating_hours(
        plant.arriving_log("plating"), folder
    ),
    "machine_sessions": lambda plant, folder: track_sessions(
        plant.arriving_log("circuit"), "scale_ppm", folder
    ),
    "queue_times": lambda plant, folder: track_waits(plant.arriving_history(), folder),
    "workbook_queue_times": lambda plant, folder: track_workbook_waits(
        plant.arriving_workbooks(), folder
    ),
    "stalled_lots": lambda plant, folder: track_stalls(
        plant.arriving_history(), folder
    ),
}
