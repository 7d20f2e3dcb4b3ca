-- uses: time_weighted_energy, compliance_summary
SELECT system_id, year, month, energy_expected_kwh, nominal_kwh, integrated_kwh, energy_status AS reported_status,
       if(integrated_kwh < energy_expected_kwh, 'BREACH',
          if(integrated_kwh < energy_expected_kwh * 1.05, 'AT_RISK', 'COMPLIANT')) AS integrated_status
FROM time_weighted_energy JOIN compliance_summary USING (system_id, year, month)
WHERE reported_status <> integrated_status
