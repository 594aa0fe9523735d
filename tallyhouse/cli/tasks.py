"""Commands for the task list."""

from pyspark.sql import SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.options import (
    Arguments,
    command,
    option,
    output_options,
    source_options,
)
from tallyhouse.plans.tasks.commands import with_task_number
from tallyhouse.plans.tasks.storage import TaskFile, publish_tasks
from tallyhouse.sources.schemas import TASK_COMMANDS


@command(source_options, options.FOLDER)
def task_table(spark: SparkSession, args: Arguments) -> None:
    """Replay the full command log into a table of current tasks, quarantining rejected commands."""
    commands = options.build_warehouse(spark, args).read(TASK_COMMANDS)
    options.publish_result(publish_tasks(commands, args.folder), args)


@command(
    source_options,
    options.FOLDER,
    option("--session", "name of this batch of commands", required=True),
    option(
        "--start-from", "task file without ids to take over before the first session"
    ),
)
def task_session(spark: SparkSession, args: Arguments) -> None:
    """Load the task file, apply a batch of commands and save the result."""
    task_file = TaskFile(spark, args.folder)
    if args.start_from:
        task_file.start_from(args.start_from)
    task_file.run_session(
        options.build_warehouse(spark, args).read(TASK_COMMANDS), args.session
    )
    print(task_file.location())


@command(options.FOLDER, output_options)
def task_list(spark: SparkSession, args: Arguments) -> None:
    """Publish the tasks in the task file, numbered in creation order."""
    options.write_output(with_task_number(TaskFile(spark, args.folder).tasks()), args)


COMMANDS = (task_table, task_session, task_list)
