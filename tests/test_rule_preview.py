"""What selection rules pick, on a small made-up table with known answers."""


def test_default_rules_on_stored_tables(spark, small_dir):
    from countywise.plans.population import run_entity_rule_preview

    assert run_entity_rule_preview(spark, small_dir).select("needle").distinct().count() == 6
