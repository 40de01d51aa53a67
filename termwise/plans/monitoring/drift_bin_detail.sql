-- Each saved version's whole traffic against its own baseline, bin by bin.
-- uses: traffic_bins
SELECT model_version, feature, bin_no, category, expected_share, n_values, actual_share, psi_term
FROM traffic_bins
WHERE selection = 'whole'
