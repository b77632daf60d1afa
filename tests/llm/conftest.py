import pytest


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small inputs span several partitions, as large inputs would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
