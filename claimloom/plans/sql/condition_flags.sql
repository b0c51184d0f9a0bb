-- A flag for every category shown.
-- uses: patient_conditions
SELECT patient_id_hash, claim_year, COLUMNS('^hcc_.*')::INTEGER AS '\0'
FROM (SELECT patient_id_hash, claim_year, 'hcc_' || cc_category AS flag, 1 AS raised FROM patient_conditions)
PIVOT (count(raised) FOR flag IN (
    'hcc_1', 'hcc_2', 'hcc_3', 'hcc_4', 'hcc_5', 'hcc_6', 'hcc_7', 'hcc_8', 'hcc_9', 'hcc_10', 'hcc_11', 'hcc_12',
    'hcc_13', 'hcc_14', 'hcc_15', 'hcc_16', 'hcc_17', 'hcc_18', 'hcc_19', 'hcc_20', 'hcc_21', 'hcc_22', 'hcc_23',
    'hcc_24', 'hcc_25', 'hcc_26', 'hcc_27', 'hcc_28', 'hcc_29', 'hcc_30', 'hcc_31', 'hcc_32', 'hcc_33', 'hcc_34',
    'hcc_35', 'hcc_36', 'hcc_37', 'hcc_38', 'hcc_39', 'hcc_40', 'hcc_41', 'hcc_42', 'hcc_43', 'hcc_44', 'hcc_45',
    'hcc_46', 'hcc_47', 'hcc_48', 'hcc_49', 'hcc_50', 'hcc_51', 'hcc_52', 'hcc_53', 'hcc_54', 'hcc_55', 'hcc_56',
    'hcc_57', 'hcc_58', 'hcc_59', 'hcc_60', 'hcc_61', 'hcc_62', 'hcc_63', 'hcc_64', 'hcc_65', 'hcc_66', 'hcc_67',
    'hcc_68', 'hcc_69', 'hcc_70', 'hcc_71', 'hcc_72', 'hcc_73', 'hcc_74', 'hcc_75', 'hcc_76', 'hcc_77', 'hcc_78',
    'hcc_79', 'hcc_80', 'hcc_81', 'hcc_82', 'hcc_83', 'hcc_84', 'hcc_85', 'hcc_86', 'hcc_87', 'hcc_88', 'hcc_89',
    'hcc_90', 'hcc_91', 'hcc_92', 'hcc_93', 'hcc_94', 'hcc_95', 'hcc_96', 'hcc_97', 'hcc_98', 'hcc_99', 'hcc_100',
    'hcc_101', 'hcc_102', 'hcc_103', 'hcc_104', 'hcc_105', 'hcc_106', 'hcc_107', 'hcc_108', 'hcc_109', 'hcc_110',
    'hcc_111', 'hcc_112', 'hcc_113', 'hcc_114', 'hcc_115', 'hcc_116', 'hcc_117', 'hcc_118', 'hcc_119', 'hcc_120',
    'hcc_121', 'hcc_122', 'hcc_123', 'hcc_124', 'hcc_125', 'hcc_126', 'hcc_127', 'hcc_128', 'hcc_129', 'hcc_130',
    'hcc_131', 'hcc_132', 'hcc_133', 'hcc_134', 'hcc_135', 'hcc_136', 'hcc_137', 'hcc_138', 'hcc_139', 'hcc_140',
    'hcc_141', 'hcc_142', 'hcc_143', 'hcc_144', 'hcc_145', 'hcc_146', 'hcc_147', 'hcc_148', 'hcc_149', 'hcc_150',
    'hcc_151', 'hcc_152', 'hcc_153', 'hcc_154', 'hcc_155', 'hcc_156', 'hcc_157', 'hcc_158', 'hcc_159', 'hcc_160',
    'hcc_161', 'hcc_162', 'hcc_163', 'hcc_164', 'hcc_165', 'hcc_166', 'hcc_167', 'hcc_168', 'hcc_169', 'hcc_170',
    'hcc_171', 'hcc_172', 'hcc_173', 'hcc_174', 'hcc_175', 'hcc_176', 'hcc_177'
))
