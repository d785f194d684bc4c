"""Dashboard datasets: census, alerts, patient flow, forecasts and job health."""
