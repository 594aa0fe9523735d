"""Derive the current task state from a command log.

A command has a ``task_id``, an ``action`` and, depending on the action, a ``task`` name or a
``status``. Commands are ordered by ``issued_at`` and then ``sequence``, which may be of any
orderable type. Adding an existing task resets it.

The log is not replayed. A task depends only on its latest add or remove and its latest status
command. Both are ``max`` aggregates, so Spark need not shuffle all its commands to one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import second_label
from tallyhouse.functions.rules import is_false_or_null, first_match
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_previous_value, with_row_number

ADD = "add"
SET_STATUS = "status"
REMOVE = "remove"

# Valid task statuses; the first is the initial status of a new task.
STATUSES = ("Open", "Blocked", "In Progress", "Review", "Done")

TASK_FIELDS = ("task", "status", "created_at", "status_updated_at")

_COMMAND_ORDER = ("issued_at", "sequence", "action", "task", "status")


def _validate_commands(commands: DataFrame) -> DataFrame:
    """Trim task names and add a ``reason`` to commands that fail row-level validation."""
    action = F.col("action")
    rejection_rules = [
        (F.col("task_id").isNull() | F.col("issued_at").isNull(), "incomplete"),
        (is_false_or_null(action.isin(ADD, SET_STATUS, REMOVE)), "unknown_action"),
        ((action == ADD) & is_false_or_null(F.col("task") != ""), "blank_name"),
        (
            (action == SET_STATUS) & is_false_or_null(F.col("status").isin(*STATUSES)),
            "unknown_status",
        ),
    ]
    trimmed = commands.select("task_id", *_COMMAND_ORDER).withColumn(
        "task", strip("task")
    )
    return trimmed.withColumn("reason", first_match(rejection_rules))


def _get_latest_commands(commands: DataFrame) -> DataFrame:
    """Return each task's latest valid add or remove (``life``) and status command (``change``)."""
    command = F.struct(*_COMMAND_ORDER)
    sets_status = F.col("action") == SET_STATUS
    return (
        _validate_commands(commands)
        .filter(F.col("reason").isNull())
        .groupBy("task_id")
        .agg(
            F.max(F.when(~sets_status, command)).alias("life"),
            F.max(F.when(sets_status, command)).alias("change"),
        )
    )


def _resolve_task_fields(latest_commands: DataFrame, saved: Column) -> DataFrame:
    """Apply each task's latest commands to its previous state, given as the struct ``saved``."""
    lifecycle_cmd = F.col("life")
    status_cmd = F.col("change")
    added_at = second_label(lifecycle_cmd.issued_at)
    initial_fields = dict(
        zip(TASK_FIELDS, (lifecycle_cmd.task, F.lit(STATUSES[0]), added_at, added_at))
    )
    task = first_match(
        [
            (lifecycle_cmd.isNull(), saved),
            (lifecycle_cmd.action == ADD, F.struct(*alias_columns(initial_fields))),
        ]
    )
    updated_task = task.withField("status", status_cmd.status).withField(
        "status_updated_at", second_label(status_cmd.issued_at)
    )
    state = F.when(
        status_cmd.isNotNull() & is_false_or_null(status_cmd < lifecycle_cmd),
        updated_task,
    ).otherwise(task)
    return latest_commands.select("task_id", state.alias("state")).select(
        "task_id", "state.*", F.col("state").isNotNull().alias("alive")
    )


def compute_task_states(commands: DataFrame) -> DataFrame:
    """Return the state and ``alive`` flag of each task with a valid command. Supports streaming."""
    return _resolve_task_fields(_get_latest_commands(commands), saved=F.lit(None))


def get_live_tasks(commands: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Return the tasks that exist after applying all commands to the optional ``saved`` snapshot."""
    if saved is None:
        states = compute_task_states(commands)
    else:
        snapshot = saved.select("task_id", F.struct(*TASK_FIELDS).alias("saved"))
        states = _resolve_task_fields(
            _get_latest_commands(commands).join(snapshot, "task_id", "full"),
            F.col("saved"),
        )
    return states.filter("alive").drop("alive")


def find_rejected_commands(
    commands: DataFrame, saved: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rejected commands, each with its ``reason``.

    These are invalid commands, plus status updates and removals of tasks that did not exist then.
    """
    action, reason = F.col("action"), F.col("reason")
    exists_after = F.when(reason.isNull() & (action != SET_STATUS), action == ADD)
    log = with_previous_value(
        _validate_commands(commands),
        "task_id",
        _COMMAND_ORDER,
        exists_after,
        "was_alive",
    )
    if saved is not None:
        existing = saved.select("task_id", F.lit(True).alias("was_saved")).distinct()
        log = skew_join(log, existing, "task_id", "left")
        log = log.withColumn("was_alive", F.coalesce("was_alive", "was_saved"))
    missing_task_reason = F.when(
        (action != ADD) & is_false_or_null(F.col("was_alive")), "absent_task"
    )
    rejected = log.select(
        "task_id",
        *_COMMAND_ORDER,
        F.coalesce(reason, missing_task_reason).alias("reason")
    )
    return rejected.filter(reason.isNotNull())


def with_task_number(tasks: DataFrame) -> DataFrame:
    """Add a sequential ``task_number``, ordered by creation time and then task id."""
    return with_row_number(tasks, ["created_at", "task_id"], "task_number")
