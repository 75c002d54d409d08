SELECT avg(abs(label - prediction)) AS mae,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(*)) AS r2,
       count(*) AS rows
FROM detrended
