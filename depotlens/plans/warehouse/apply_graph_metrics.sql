-- uses: weight, volatility
SELECT distribution, coalesce(w.weight, 0) AS weight, v.volatility
FROM volatility v LEFT JOIN weight w USING (distribution)
