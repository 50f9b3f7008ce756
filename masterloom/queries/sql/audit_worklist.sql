-- uses: audit_sample, reconcile_all_prices
SELECT s.*, r.observed_price, r.status
FROM audit_sample s JOIN reconcile_all_prices r ON s.partnum IS NOT DISTINCT FROM r.partnum
