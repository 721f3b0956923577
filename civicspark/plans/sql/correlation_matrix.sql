-- Pearson correlations of the per-state variables, pairwise over non-null rows.
WITH a AS (/*analysis_compliance*/)
SELECT 'sanctions_per_100k' AS var_x, 'sanctions_per_100k' AS var_y, CASE WHEN regr_count(sanctions_per_100k, sanctions_per_100k) >= 2 AND regr_sxx(sanctions_per_100k, sanctions_per_100k) > 0 AND regr_syy(sanctions_per_100k, sanctions_per_100k) > 0 THEN 1.0 END AS correlation FROM a
UNION ALL
SELECT 'sanctions_per_100k' AS var_x, 'avg_literacy_rate' AS var_y, CASE WHEN regr_count(avg_literacy_rate, sanctions_per_100k) >= 2 AND regr_sxx(avg_literacy_rate, sanctions_per_100k) > 0 AND regr_syy(avg_literacy_rate, sanctions_per_100k) > 0 THEN regr_sxy(avg_literacy_rate, sanctions_per_100k) / sqrt(regr_sxx(avg_literacy_rate, sanctions_per_100k) * regr_syy(avg_literacy_rate, sanctions_per_100k)) END AS correlation FROM a
UNION ALL
SELECT 'sanctions_per_100k' AS var_x, 'avg_income' AS var_y, CASE WHEN regr_count(avg_income, sanctions_per_100k) >= 2 AND regr_sxx(avg_income, sanctions_per_100k) > 0 AND regr_syy(avg_income, sanctions_per_100k) > 0 THEN regr_sxy(avg_income, sanctions_per_100k) / sqrt(regr_sxx(avg_income, sanctions_per_100k) * regr_syy(avg_income, sanctions_per_100k)) END AS correlation FROM a
UNION ALL
SELECT 'sanctions_per_100k' AS var_x, 'log_population' AS var_y, CASE WHEN regr_count(log_population, sanctions_per_100k) >= 2 AND regr_sxx(log_population, sanctions_per_100k) > 0 AND regr_syy(log_population, sanctions_per_100k) > 0 THEN regr_sxy(log_population, sanctions_per_100k) / sqrt(regr_sxx(log_population, sanctions_per_100k) * regr_syy(log_population, sanctions_per_100k)) END AS correlation FROM a
UNION ALL
SELECT 'avg_literacy_rate' AS var_x, 'sanctions_per_100k' AS var_y, CASE WHEN regr_count(sanctions_per_100k, avg_literacy_rate) >= 2 AND regr_sxx(sanctions_per_100k, avg_literacy_rate) > 0 AND regr_syy(sanctions_per_100k, avg_literacy_rate) > 0 THEN regr_sxy(sanctions_per_100k, avg_literacy_rate) / sqrt(regr_sxx(sanctions_per_100k, avg_literacy_rate) * regr_syy(sanctions_per_100k, avg_literacy_rate)) END AS correlation FROM a
UNION ALL
SELECT 'avg_literacy_rate' AS var_x, 'avg_literacy_rate' AS var_y, CASE WHEN regr_count(avg_literacy_rate, avg_literacy_rate) >= 2 AND regr_sxx(avg_literacy_rate, avg_literacy_rate) > 0 AND regr_syy(avg_literacy_rate, avg_literacy_rate) > 0 THEN 1.0 END AS correlation FROM a
UNION ALL
SELECT 'avg_literacy_rate' AS var_x, 'avg_income' AS var_y, CASE WHEN regr_count(avg_income, avg_literacy_rate) >= 2 AND regr_sxx(avg_income, avg_literacy_rate) > 0 AND regr_syy(avg_income, avg_literacy_rate) > 0 THEN regr_sxy(avg_income, avg_literacy_rate) / sqrt(regr_sxx(avg_income, avg_literacy_rate) * regr_syy(avg_income, avg_literacy_rate)) END AS correlation FROM a
UNION ALL
SELECT 'avg_literacy_rate' AS var_x, 'log_population' AS var_y, CASE WHEN regr_count(log_population, avg_literacy_rate) >= 2 AND regr_sxx(log_population, avg_literacy_rate) > 0 AND regr_syy(log_population, avg_literacy_rate) > 0 THEN regr_sxy(log_population, avg_literacy_rate) / sqrt(regr_sxx(log_population, avg_literacy_rate) * regr_syy(log_population, avg_literacy_rate)) END AS correlation FROM a
UNION ALL
SELECT 'avg_income' AS var_x, 'sanctions_per_100k' AS var_y, CASE WHEN regr_count(sanctions_per_100k, avg_income) >= 2 AND regr_sxx(sanctions_per_100k, avg_income) > 0 AND regr_syy(sanctions_per_100k, avg_income) > 0 THEN regr_sxy(sanctions_per_100k, avg_income) / sqrt(regr_sxx(sanctions_per_100k, avg_income) * regr_syy(sanctions_per_100k, avg_income)) END AS correlation FROM a
UNION ALL
SELECT 'avg_income' AS var_x, 'avg_literacy_rate' AS var_y, CASE WHEN regr_count(avg_literacy_rate, avg_income) >= 2 AND regr_sxx(avg_literacy_rate, avg_income) > 0 AND regr_syy(avg_literacy_rate, avg_income) > 0 THEN regr_sxy(avg_literacy_rate, avg_income) / sqrt(regr_sxx(avg_literacy_rate, avg_income) * regr_syy(avg_literacy_rate, avg_income)) END AS correlation FROM a
UNION ALL
SELECT 'avg_income' AS var_x, 'avg_income' AS var_y, CASE WHEN regr_count(avg_income, avg_income) >= 2 AND regr_sxx(avg_income, avg_income) > 0 AND regr_syy(avg_income, avg_income) > 0 THEN 1.0 END AS correlation FROM a
UNION ALL
SELECT 'avg_income' AS var_x, 'log_population' AS var_y, CASE WHEN regr_count(log_population, avg_income) >= 2 AND regr_sxx(log_population, avg_income) > 0 AND regr_syy(log_population, avg_income) > 0 THEN regr_sxy(log_population, avg_income) / sqrt(regr_sxx(log_population, avg_income) * regr_syy(log_population, avg_income)) END AS correlation FROM a
UNION ALL
SELECT 'log_population' AS var_x, 'sanctions_per_100k' AS var_y, CASE WHEN regr_count(sanctions_per_100k, log_population) >= 2 AND regr_sxx(sanctions_per_100k, log_population) > 0 AND regr_syy(sanctions_per_100k, log_population) > 0 THEN regr_sxy(sanctions_per_100k, log_population) / sqrt(regr_sxx(sanctions_per_100k, log_population) * regr_syy(sanctions_per_100k, log_population)) END AS correlation FROM a
UNION ALL
SELECT 'log_population' AS var_x, 'avg_literacy_rate' AS var_y, CASE WHEN regr_count(avg_literacy_rate, log_population) >= 2 AND regr_sxx(avg_literacy_rate, log_population) > 0 AND regr_syy(avg_literacy_rate, log_population) > 0 THEN regr_sxy(avg_literacy_rate, log_population) / sqrt(regr_sxx(avg_literacy_rate, log_population) * regr_syy(avg_literacy_rate, log_population)) END AS correlation FROM a
UNION ALL
SELECT 'log_population' AS var_x, 'avg_income' AS var_y, CASE WHEN regr_count(avg_income, log_population) >= 2 AND regr_sxx(avg_income, log_population) > 0 AND regr_syy(avg_income, log_population) > 0 THEN regr_sxy(avg_income, log_population) / sqrt(regr_sxx(avg_income, log_population) * regr_syy(avg_income, log_population)) END AS correlation FROM a
UNION ALL
SELECT 'log_population' AS var_x, 'log_population' AS var_y, CASE WHEN regr_count(log_population, log_population) >= 2 AND regr_sxx(log_population, log_population) > 0 AND regr_syy(log_population, log_population) > 0 THEN 1.0 END AS correlation FROM a
