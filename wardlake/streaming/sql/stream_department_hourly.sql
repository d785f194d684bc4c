-- However the stream is cut into batches, it ends with the rows of a full rebuild.
SELECT * FROM ${department_hourly}
