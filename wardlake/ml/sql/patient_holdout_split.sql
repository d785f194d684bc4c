-- A quarter of the patients are held out.
SELECT * EXCLUDE (draw), if(draw < 0.25, 'test', 'train') AS split FROM ${patient_draws}
