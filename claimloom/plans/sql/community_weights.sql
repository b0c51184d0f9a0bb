-- The weight of each factor in the Community model.
SELECT variable_code, weight FROM hcc_weights WHERE model_type = 'Community'
