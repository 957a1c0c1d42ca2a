invoice_number || '_' || coalesce(invoice_model_number, 'NA')
