WITH cycles AS (
    SELECT sku, list(selected_model ORDER BY evaluation_run_date DESC) AS models FROM winner_history GROUP BY sku
),
counted AS (
    SELECT *,
        [age FOR age IN range(1, len(models)) IF models[age] != models[age + 1]] AS switches,
        [len([other FOR other IN models IF other = model]) FOR model IN models] AS wins
    FROM cycles
)
SELECT sku, len(models) AS n_cycles, len(switches) AS n_switches, models[1] AS latest_model,
    coalesce(switches[1], len(models)) AS latest_streak,
    models[list_position(wins, list_max(wins))] AS top_model,
    list_max(wins) / len(models) AS top_model_share
FROM counted
