SELECT name, version, model_id, description, mse, r2, count(*) OVER (PARTITION BY name) AS versions
FROM model_versions
QUALIFY version = max(version) OVER (PARTITION BY name)
