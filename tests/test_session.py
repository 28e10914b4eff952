from tallyhouse import session


def test_cluster_defaults_do_not_override_existing_config(spark, set_conf, monkeypatch):
    overridden_key, *unset_keys = session._CLUSTER_CONFIG
    for key in unset_keys:
        # Call set_conf before unsetting so the original value is restored after the test.
        set_conf(key, session._CLUSTER_CONFIG[key])
        spark.conf.unset(key)
    set_conf(overridden_key, "7")
    set_conf("spark.sql.session.timeZone", "UTC")
    monkeypatch.setattr(session, "is_local", lambda master: False)

    conf = session.build_session().conf
    actual = {key: conf.get(key) for key in session._CLUSTER_CONFIG}
    assert actual == session._CLUSTER_CONFIG | {overridden_key: "7"}
