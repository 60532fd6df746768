from podium.sources import jdbc


def test_keyed_update_statement_updates_only_staged_keys():
    sql = jdbc.keyed_update_statement("sessions", "sessions_staging_x", "id", "session_rate")
    assert sql == ('UPDATE sessions SET "session_rate" = (SELECT s."session_rate" FROM sessions_staging_x s '
                   'WHERE s."id" = sessions."id") WHERE "id" IN (SELECT "id" FROM sessions_staging_x)')


class _Writer:
    """Stands in for DataFrameWriter: records the options instead of connecting."""

    def __init__(self, log):
        self.log = log

    def format(self, name):
        self.log.append(("format", name))
        return self

    def mode(self, mode):
        self.log.append(("mode", mode))
        return self

    def option(self, key, value):
        self.log.append((key, value))
        return self

    def options(self, **kwargs):
        return self

    def save(self):
        self.log.append(("save",))


class _Frame:
    def __init__(self, log):
        self.log = log
        self.write = _Writer(log)

    def select(self, *cols):
        return self

    def dropDuplicates(self, cols):
        return self


def test_update_uses_a_fresh_staging_table_and_drops_it():
    log, statements = [], []
    jdbc.update_by_key_jdbc(_Frame(log), "jdbc:test", "speaker", "speaker_id", "speaker_rate", statements.append)
    staging = dict(e for e in log if len(e) == 2)["dbtable"]
    assert staging.startswith("speaker_staging_") and ("mode", "errorifexists") in log
    assert statements[0].startswith("UPDATE speaker SET") and statements[1] == f"DROP TABLE {staging}"
