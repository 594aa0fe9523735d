"""Test the task list against a sequential replay of the command log."""

from pathlib import Path

import pytest

from tallyhouse.plans.tasks.commands import get_live_tasks, with_task_number
from tallyhouse.plans.tasks.storage import (
    TaskFile,
    parse_lines,
    publish_tasks,
    read_lines,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import TASK_COMMANDS
from tests.building import collect_sorted_rows, stopped_before_committing
from tests.task_logs import START, generate_random_commands, replay

COMMANDS = generate_random_commands()
TASKS, REJECTED = replay(COMMANDS)
NOW = "2024-09-08 00:00:00"


@pytest.fixture
def log(data):
    data.add(TASK_COMMANDS, *reversed(COMMANDS))
    data.add(TASK_COMMANDS, *COMMANDS[::4])
    return data.tables.read(TASK_COMMANDS)


def test_tasks_match_replay_with_out_of_order_and_duplicate_commands(spark, log, out):
    assert collect_sorted_rows(publish_tasks(log, out).read()) == TASKS
    assert (
        collect_sorted_rows(TaskFile(spark, out).rejected.read(), "sequence", "reason")
        == REJECTED
    )


def test_tasks_are_numbered_by_creation_time_then_id(log):
    sorted_tasks = sorted(TASKS, key=lambda task: (task[3], task[0]))
    expected = [(number, *task) for number, task in enumerate(sorted_tasks, start=1)]
    assert collect_sorted_rows(with_task_number(get_live_tasks(log))) == expected


def test_sessions_resume_from_saved_file_after_failure(spark, log, out):
    morning_df = log.filter("sequence < 250")
    evening_df = log.filter("sequence >= 250")
    TaskFile(spark, out).run_session(morning_df, "morning")
    with stopped_before_committing("tasks"):
        TaskFile(spark, out).run_session(evening_df, "evening")
    assert (
        collect_sorted_rows(TaskFile(spark, out).tasks()) == replay(COMMANDS[:250])[0]
    )

    task_file = TaskFile(spark, out)
    task_file.run_session(evening_df, "evening")
    task_file.run_session(morning_df, "morning")
    assert collect_sorted_rows(task_file.tasks()) == TASKS
    assert (
        collect_sorted_rows(task_file.rejected.read(), "sequence", "reason") == REJECTED
    )


def test_task_names_with_delimiters_or_line_breaks_are_quarantined(spark, out):
    names = {-1: "fine", 2: "a|b", 3: "a\nb", 4: "a\rb"}
    add_commands = [
        (task_id, START, 0, "add", name, None) for task_id, name in names.items()
    ]
    task_file = TaskFile(spark, out)
    task_file.run_session(
        create_literal_df(spark, add_commands, TASK_COMMANDS.ddl), "only"
    )
    assert collect_sorted_rows(task_file.lines()) == [(-1, f"-1 fine|Open|{NOW}|{NOW}")]
    assert collect_sorted_rows(task_file.quarantine.read(), "task_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_parses_only_lines_with_exactly_four_fields(spark, tmp_path):
    # Synthetic lines, most of them deliberately malformed.
    lines = [
        "\t a | b|c|d\xa0",
        "|||",
        '"x|y"|b|c',
        "a|b|c",
        "a|b|c|d|",
        "",
        "a\u2028b|c|d|e",
    ]
    path = tmp_path / "tasks.txt"
    assert read_lines(spark, str(path)).isEmpty()
    path.write_text("\r\n".join(lines), encoding="utf-8")
    parsed_rows = (tuple(line.strip().split("|")) for line in lines)
    expected = sorted(row for row in parsed_rows if len(row) == 4)
    assert collect_sorted_rows(parse_lines(read_lines(spark, str(path)))) == expected


def test_file_without_ids_is_imported_in_creation_order(spark, tmp_path, out):
    input_path = tmp_path / "plain.txt"
    input_path.write_text(
        "Second|Done|2024-02-01|2024-02-02\n3 apples|Open|2024-01-01|2024-01-01\n"
    )
    task_file = TaskFile(spark, out)
    task_file.start_from(str(input_path))
    assert collect_sorted_rows(task_file.tasks(), "task_id", "task") == [
        (1, "3 apples"),
        (2, "Second"),
    ]


def test_manually_added_task_without_id_is_quarantined(spark, log, out):
    task_file = TaskFile(spark, out)
    task_file.run_session(log, "first")
    Path(task_file.location(), "extra.txt").write_text("Call|Open|a|b\nhalf|a line\n")
    task_file.run_session(log.limit(0), "second")
    assert collect_sorted_rows(task_file.tasks()) == TASKS
    assert collect_sorted_rows(task_file.quarantine.read(), "task_id", "task") == [
        (None, "Call")
    ]
