"""Synthetic task command log and a reference implementation that replays it sequentially."""

import random
from datetime import datetime, timedelta

from tallyhouse.plans.tasks.commands import STATUSES

START = datetime(2024, 9, 8)


def generate_random_commands(num_commands: int = 300) -> list[dict]:
    """Generate commands in issue order, with timestamp ties, a hot key and invalid commands."""
    rng = random.Random(2)
    return [
        {
            "task_id": rng.choice([0] * 15 + list(range(1, 30)) + [None]),
            "issued_at": START + timedelta(milliseconds=700 * (sequence // 3)),
            "sequence": sequence,
            "action": rng.choice(
                ["add", "add", "status", "status", "status", "remove", "edit"]
            ),
            "task": rng.choice(
                ["Pack", " Ship\u3000", '12 "boxes"', "Count", "\t ", None]
            ),
            "status": rng.choice([*STATUSES, "done", None]),
        }
        for sequence in range(num_commands)
    ]


def replay(commands: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Apply commands in order and return the remaining tasks and (sequence, reason) rejections."""
    tasks: dict[int, tuple] = {}
    outcomes = [
        (command["sequence"], _apply_command(tasks, **command)) for command in commands
    ]
    remaining_tasks = sorted((task_id, *fields) for task_id, fields in tasks.items())
    return remaining_tasks, [outcome for outcome in outcomes if outcome[1]]


def _apply_command(tasks, task_id, issued_at, action, task, status, **_) -> str | None:
    timestamp = f"{issued_at:%Y-%m-%d %H:%M:%S}"
    if task_id is None:
        return "incomplete"
    if action not in ("add", "status", "remove"):
        return "unknown_action"
    if action == "add" and not (task or "").strip():
        return "blank_name"
    if action == "status" and status not in STATUSES:
        return "unknown_status"
    if action != "add" and task_id not in tasks:
        return "absent_task"
    previous = tasks.pop(task_id, None)
    if action == "add":
        tasks[task_id] = (task.strip(), "Open", timestamp, timestamp)
    elif action == "status":
        tasks[task_id] = (previous[0], status, previous[2], timestamp)
    return None
