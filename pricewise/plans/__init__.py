"""One function per job: (spark, folder of tables) -> DataFrame, with reference SQL beside it."""
