"""Test that vector search task code can be unpickled on executors without lotlens installed."""

import subprocess
import sys

from pyspark import cloudpickle

from lotlens.llm import approximation_files, hard_negatives, pivot_cells, vantage_trees


def test_task_code_unpickles_without_package_installed():
    searchers = [module._searcher for module in (hard_negatives, vantage_trees)]
    payload = cloudpickle.dumps(
        [*searchers, approximation_files._make_candidate_refiner, pivot_cells.Router]
    )
    load_script = "import pickle, sys; sys.modules['lotlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", load_script], input=payload, check=True)
