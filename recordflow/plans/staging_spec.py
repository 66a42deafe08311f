"""Column layout of the four staged patient exports.

Each entry is ``(staged_name, kind, source)``, in output order. Kinds: ``value`` copies the export
column (text has empty and ``'null'`` cells turned into NULL), ``epoch`` turns epoch milliseconds into
a UTC timestamp, ``slots`` packs the flattened ``source_0 … source_n`` columns into an array, and
``merge`` takes the first non-NULL of several spellings, newest first. Phone numbers stay text so
that leading zeros survive.
"""

from __future__ import annotations


PATIENTS = (
    ('mongodb_patient_id', 'value', '_id'),
    ('patient_code', 'value', 'code'),
    ('national_id', 'value', 'nic'),
    ('first_name', 'value', 'firstName'),
    ('last_name', 'value', 'lastName'),
    ('gender', 'value', 'gender'),
    ('date_of_birth', 'epoch', 'dob'),
    ('age_at_diagnosis', 'value', 'ageAtDiagnosis'),
    ('education_level', 'value', 'educationLevel'),
    ('contact_number', 'value', 'contactNumber'),
    ('contact_number_2', 'value', 'contactNumber2'),
    ('address', 'value', 'address'),
    ('email', 'value', 'email'),
    ('diagnosis', 'value', 'diagnosis'),
    ('diagnosis_date', 'epoch', 'createdTime'),
    ('diagnosis_extra', 'value', 'diagnosisExtra'),
    ('family_history', 'value', 'familyHx'),
    ('pancreatic_diabetes_cause', 'value', 'pancreaticDiabetesCause'),
    ('mody_type', 'value', 'modyType'),
    ('mody_gene', 'value', 'modyGene'),
    ('c_peptide_done', 'value', 'cPeptideDone'),
    ('c_peptide_done_at', 'epoch', 'cPeptideDoneAt'),
    ('c_peptide_value', 'value', 'cPeptide'),
    ('c_peptide_unit', 'value', 'cPeptideUnit'),
    ('gad_done', 'value', 'gadDone'),
    ('gad_done_at', 'epoch', 'gadDoneAt'),
    ('gad_result', 'value', 'gad'),
    ('height', 'value', 'height'),
    ('weight', 'value', 'weight'),
    ('systolic_bp', 'value', 'systolicBP'),
    ('diastolic_bp', 'value', 'diastolicBP'),
    ('macrovascular_complications', 'slots', 'macrovascularComplications'),
    ('retinopathy', 'value', 'retinopathy'),
    ('neuropathy', 'value', 'neuropathy'),
    ('nephropathy', 'value', 'nephropathy'),
    ('no_nephropathy_features', 'value', 'noNephropathyFeatures'),
    ('diabetic_foot_disease', 'value', 'diabeticFootDisease'),
    ('other_diseases', 'slots', 'otherDiseases'),
    ('hypertension', 'value', 'hypertension'),
    ('hypertension_target_achieved', 'value', 'hypertensionTargetAchieved'),
    ('dyslipidemia', 'value', 'dyslipidemia'),
    ('dyslipidemic_target_achieved', 'value', 'dyslipidemicTargetAchieved'),
    ('smoking', 'value', 'smoking'),
    ('serum_creatinine', 'value', 'serumCreatinine'),
    ('serum_creatinine_unit', 'value', 'serumCreatinineUnit'),
    ('serum_creatinine_high', 'value', 'serumCreatinineHigh'),
    ('micro_albuminuria', 'value', 'microAlbuminurea'),
    ('macro_albuminuria', 'value', 'macroAlbumiurea'),
    ('urine_albumin_creatin_ratio', 'value', 'urineAlbuminCreatinRatio'),
    ('urine_albumin_creatinine_unit', 'value', 'urineAlbuminCreatinineUnit'),
    ('urine_albumin_creatinine_unit_alt', 'value', 'urinAlbuminCreatinineUnit'),
    ('dka', 'value', 'dka'),
    ('dka_frequency', 'value', 'dkaFrequency'),
    ('episodes_of_dka', 'value', 'episodesOfDKA'),
    ('hypoglycemia_frequency', 'value', 'hypoglycemiaFrequency'),
    ('hypoglycemia_severity', 'value', 'hypoglycemiaSeverity'),
    ('hypoglycemia_awareness', 'value', 'hypoglycemiaAwareness'),
    ('no_of_severe_hypoglycemia', 'value', 'noOfSevereHypoglycemia'),
    ('no_of_less_severe_hypoglycemia', 'value', 'noOfLessSevereHypoglycemia'),
    ('occurrence_of_severe_hypoglycemia', 'value', 'occurenceOfevereHypoglycemia'),
    ('frequency_of_less_severe_hypoglycemia', 'value', 'frequencyOfLessSevereHypoglycemia'),
    ('current_dm_treatment', 'value', 'currentDmTreatment'),
    ('insulin_regimen', 'value', 'insulinRegimen'),
    ('type_of_long_acting_insulin', 'value', 'typeOfLongActingInsulin'),
    ('type_of_short_acting_insulin', 'value', 'typeOfShortActingInsulin'),
    ('daily_injections', 'value', 'dailyInjections'),
    ('total_daily_dose', 'value', 'totalDailyDose'),
    ('carb_counting', 'value', 'carbCounting'),
    ('home_adjustment_of_insulin', 'value', 'homeAdjustmentOfInsulin'),
    ('hba1c_value_percent', 'value', 'hbalcValuePercent'),
    ('hba1c_date', 'epoch', 'hba1cDate'),
    ('second_hba1c_value_percent', 'value', 'secondHba1cValuePercent'),
    ('second_hba1c_date', 'epoch', 'secondHba1cDate'),
    ('third_hba1c_value_percent', 'value', 'thirdHba1cValuePercent'),
    ('third_hba1c_date', 'epoch', 'thirdHba1cDate'),
    ('fourth_hba1c_value_percent', 'value', 'fourthHba1cValuePercent'),
    ('fourth_hba1c_date', 'epoch', 'fourthHba1cDate'),
    ('glucose_monitoring_method', 'value', 'glucoseMonitoringMethod'),
    ('smbg_frequency', 'value', 'smbgFrequency'),
    ('smbg_number_per_week', 'value', 'smbgNumberPerWeek'),
    ('smbg_number_per_month', 'value', 'smbgNumberPerMonth'),
    ('attending_school', 'value', 'attendingSchool'),
    ('attending_special_school', 'value', 'attendingSpecialSchool'),
    ('grade', 'value', 'grade'),
    ('appropriate_grade', 'value', 'appropriateGrade'),
    ('limiting_school', 'value', 'limitingSchool'),
    ('reason_for_no_school', 'value', 'reasonForNoSchool'),
    ('highest_level_of_education', 'value', 'highestLevelOfEducation'),
    ('education_program', 'value', 'educationProgram'),
    ('diabetes_coping_capabilities', 'value', 'diabetesCopingCapabilities'),
    ('donations_required', 'value', 'donationsRequired'),
    ('free_resources', 'slots', 'freeResources'),
    ('follow_up_number', 'value', 'followUp'),
    ('last_followup_at', 'epoch', 'lastFollowupAt'),
    ('follow_up_time', 'epoch', 'followUpTime'),
    ('baseline_incomplete', 'value', 'baselineIncomplete'),
    ('followup_incomplete', 'value', 'followupIncomplete'),
    ('status', 'value', 'status'),
    ('deceased_date', 'epoch', 'deceasedDate'),
    ('patient_latest_picture', 'value', 'patientLatestPicture'),
    ('owner', 'value', 'owner'),
    ('updated_by', 'value', 'updatedBy'),
    ('updated_from', 'value', 'updatedFrom'),
    ('updated_cause', 'value', 'updatedCause'),
    ('update_sequence', 'value', 'updateSequence'),
    ('updated_at', 'epoch', 'updatedTime'),
    ('last_updated_at', 'epoch', 'lastUpdatedTime'),
    ('special_notes', 'value', 'specialNotes'),
    ('missing_fields', 'slots', 'missingFields'),
)


HISTORY = (
    ('mongodb_history_id', 'value', '_id'),
    ('patient_code', 'value', 'code'),
    ('national_id', 'value', 'nic'),
    ('first_name', 'value', 'firstName'),
    ('last_name', 'value', 'lastName'),
    ('gender', 'value', 'gender'),
    ('date_of_birth', 'epoch', 'dob'),
    ('age_at_diagnosis', 'value', 'ageAtDiagnosis'),
    ('education_level', 'value', 'educationLevel'),
    ('contact_number', 'value', 'contactNumber'),
    ('contact_number_2', 'value', 'contactNumber2'),
    ('address', 'value', 'address'),
    ('email', 'value', 'email'),
    ('record_created_at', 'epoch', 'createdTime'),
    ('followup_number', 'value', 'followUp'),
    ('followup_year', 'value', 'followupYear'),
    ('follow_up_time', 'epoch', 'followUpTime'),
    ('last_followup_at', 'epoch', 'lastFollowupAt'),
    ('baseline_incomplete', 'value', 'baselineIncomplete'),
    ('followup_incomplete', 'value', 'followupIncomplete'),
    ('diagnosis', 'value', 'diagnosis'),
    ('diagnosis_extra', 'value', 'diagnosisExtra'),
    ('family_history', 'value', 'familyHx'),
    ('pancreatic_diabetes_cause', 'value', 'pancreaticDiabetesCause'),
    ('mody_type', 'value', 'modyType'),
    ('mody_gene', 'value', 'modyGene'),
    ('c_peptide_done', 'value', 'cPeptideDone'),
    ('c_peptide_done_at', 'epoch', 'cPeptideDoneAt'),
    ('c_peptide_value', 'value', 'cPeptide'),
    ('c_peptide_unit', 'value', 'cPeptideUnit'),
    ('gad_done', 'value', 'gadDone'),
    ('gad_done_at', 'epoch', 'gadDoneAt'),
    ('gad_result', 'value', 'gad'),
    ('height', 'value', 'height'),
    ('weight', 'value', 'weight'),
    ('systolic_bp', 'value', 'systolicBP'),
    ('diastolic_bp', 'value', 'diastolicBP'),
    ('macrovascular_complications', 'slots', 'macrovascularComplications'),
    ('retinopathy', 'value', 'retinopathy'),
    ('neuropathy', 'value', 'neuropathy'),
    ('nephropathy', 'value', 'nephropathy'),
    ('no_nephropathy_features', 'value', 'noNephropathyFeatures'),
    ('diabetic_foot_disease', 'value', 'diabeticFootDisease'),
    ('other_diseases', 'slots', 'otherDiseases'),
    ('hypertension', 'value', 'hypertension'),
    ('hypertension_target_achieved', 'value', 'hypertensionTargetAchieved'),
    ('dyslipidemia', 'value', 'dyslipidemia'),
    ('dyslipidemic_target_achieved', 'value', 'dyslipidemicTargetAchieved'),
    ('smoking', 'value', 'smoking'),
    ('gfr', 'value', 'gfr'),
    ('serum_creatinine', 'value', 'serumCreatinine'),
    ('serum_creatinine_unit', 'value', 'serumCreatinineUnit'),
    ('serum_creatinine_high', 'value', 'serumCreatinineHigh'),
    ('micro_albuminuria', 'value', 'microAlbuminurea'),
    ('macro_albuminuria', 'value', 'macroAlbumiurea'),
    ('urine_albumin_creatin_ratio', 'value', 'urineAlbuminCreatinRatio'),
    ('urine_albumin_creatinine_unit', 'value', 'urineAlbuminCreatinineUnit'),
    ('urine_albumin_creatinine_unit_alt', 'value', 'urinAlbuminCreatinineUnit'),
    ('dka', 'value', 'dka'),
    ('dka_frequency', 'value', 'dkaFrequency'),
    ('episodes_of_dka', 'value', 'episodesOfDKA'),
    ('hypoglycemia_frequency', 'value', 'hypoglycemiaFrequency'),
    ('hypoglycemia_severity', 'value', 'hypoglycemiaSeverity'),
    ('hypoglycemia_awareness', 'value', 'hypoglycemiaAwareness'),
    ('no_of_severe_hypoglycemia', 'value', 'noOfSevereHypoglycemia'),
    ('no_of_less_severe_hypoglycemia', 'value', 'noOfLessSevereHypoglycemia'),
    ('occurrence_of_severe_hypoglycemia', 'value', 'occurenceOfevereHypoglycemia'),
    ('frequency_of_less_severe_hypoglycemia', 'value', 'frequencyOfLessSevereHypoglycemia'),
    ('current_dm_treatment', 'value', 'currentDmTreatment'),
    ('insulin_regimen', 'value', 'insulinRegimen'),
    ('type_of_long_acting_insulin', 'merge', ('typeOfLongActingInsulin', 'typeOfLongLastingInsulin', 'typeOfLongLastingInsuline')),
    ('type_of_short_acting_insulin', 'merge', ('typeOfShortActingInsulin', 'typeOfShortActiveInsulin', 'typeOfShortActiveInsuline')),
    ('home_adjustment_of_insulin', 'merge', ('homeAdjustmentOfInsulin', 'homeAdjustmentOfInsuline')),
    ('daily_injections', 'value', 'dailyInjections'),
    ('total_daily_dose', 'value', 'totalDailyDose'),
    ('carb_counting', 'value', 'carbCounting'),
    ('hba1c_value_percent', 'value', 'hbalcValuePercent'),
    ('hba1c_date', 'epoch', 'hba1cDate'),
    ('second_hba1c_value_percent', 'value', 'secondHba1cValuePercent'),
    ('second_hba1c_date', 'epoch', 'secondHba1cDate'),
    ('third_hba1c_value_percent', 'value', 'thirdHba1cValuePercent'),
    ('third_hba1c_date', 'epoch', 'thirdHba1cDate'),
    ('fourth_hba1c_value_percent', 'value', 'fourthHba1cValuePercent'),
    ('fourth_hba1c_date', 'epoch', 'fourthHba1cDate'),
    ('glucose_monitoring_method', 'value', 'glucoseMonitoringMethod'),
    ('smbg_frequency', 'value', 'smbgFrequency'),
    ('smbg_number_per_week', 'value', 'smbgNumberPerWeek'),
    ('smbg_number_per_month', 'value', 'smbgNumberPerMonth'),
    ('attending_school', 'value', 'attendingSchool'),
    ('attending_special_school', 'value', 'attendingSpecialSchool'),
    ('grade', 'value', 'grade'),
    ('appropriate_grade', 'value', 'appropriateGrade'),
    ('limiting_school', 'value', 'limitingSchool'),
    ('reason_for_no_school', 'value', 'reasonForNoSchool'),
    ('highest_level_of_education', 'value', 'highestLevelOfEducation'),
    ('education_program', 'value', 'educationProgram'),
    ('diabetes_coping_capabilities', 'value', 'diabetesCopingCapabilities'),
    ('donations_required', 'value', 'donationsRequired'),
    ('free_resources', 'slots', 'freeResources'),
    ('status', 'value', 'status'),
    ('deceased_date', 'epoch', 'deceasedDate'),
    ('cause_of_death', 'value', 'causeOfDeath'),
    ('patient_latest_picture', 'value', 'patientLatestPicture'),
    ('owner', 'value', 'owner'),
    ('updated_by', 'value', 'updatedBy'),
    ('updated_from', 'value', 'updatedFrom'),
    ('updated_cause', 'value', 'updatedCause'),
    ('update_sequence', 'value', 'updateSequence'),
    ('updated_at', 'epoch', 'updatedTime'),
    ('last_updated_at', 'epoch', 'lastUpdatedTime'),
    ('special_notes', 'value', 'specialNotes'),
    ('missing_fields', 'slots', 'missingFields'),
)


FOLLOWUPS = (
    ('mongodb_followup_id', 'value', '_id'),
    ('patient_code', 'value', 'code'),
    ('followup_number', 'value', 'followUp'),
    ('followup_year', 'value', 'followupYear'),
    ('first_name', 'value', 'firstName'),
    ('last_name', 'value', 'lastName'),
    ('gender', 'value', 'gender'),
    ('date_of_birth', 'epoch', 'dob'),
    ('age_at_diagnosis', 'value', 'ageAtDiagnosis'),
    ('education_level', 'value', 'educationLevel'),
    ('baseline_incomplete', 'value', 'baselineIncomplete'),
    ('followup_incomplete', 'value', 'followupIncomplete'),
    ('followup_date', 'epoch', 'createdTime'),
    ('follow_up_time', 'epoch', 'followUpTime'),
    ('last_followup_at', 'epoch', 'lastFollowupAt'),
    ('diagnosis', 'value', 'diagnosis'),
    ('family_history', 'value', 'familyHx'),
    ('pancreatic_diabetes_cause', 'value', 'pancreaticDiabetesCause'),
    ('c_peptide_done', 'value', 'cPeptideDone'),
    ('c_peptide_done_at', 'epoch', 'cPeptideDoneAt'),
    ('c_peptide_value', 'value', 'cPeptide'),
    ('c_peptide_unit', 'value', 'cPeptideUnit'),
    ('gad_done', 'value', 'gadDone'),
    ('gad_done_at', 'epoch', 'gadDoneAt'),
    ('gad_result', 'value', 'gad'),
    ('height', 'value', 'height'),
    ('weight', 'value', 'weight'),
    ('systolic_bp', 'value', 'systolicBP'),
    ('diastolic_bp', 'value', 'diastolicBP'),
    ('macrovascular_complications', 'slots', 'macrovascularComplications'),
    ('retinopathy', 'value', 'retinopathy'),
    ('neuropathy', 'value', 'neuropathy'),
    ('nephropathy', 'value', 'nephropathy'),
    ('no_nephropathy_features', 'value', 'noNephropathyFeatures'),
    ('diabetic_foot_disease', 'value', 'diabeticFootDisease'),
    ('other_diseases', 'slots', 'otherDiseases'),
    ('hypertension', 'value', 'hypertension'),
    ('hypertension_target_achieved', 'value', 'hypertensionTargetAchieved'),
    ('dyslipidemia', 'value', 'dyslipidemia'),
    ('dyslipidemic_target_achieved', 'value', 'dyslipidemicTargetAchieved'),
    ('smoking', 'value', 'smoking'),
    ('serum_creatinine', 'value', 'serumCreatinine'),
    ('serum_creatinine_unit', 'value', 'serumCreatinineUnit'),
    ('serum_creatinine_high', 'value', 'serumCreatinineHigh'),
    ('micro_albuminuria', 'value', 'microAlbuminurea'),
    ('macro_albuminuria', 'value', 'macroAlbumiurea'),
    ('urine_albumin_creatin_ratio', 'value', 'urineAlbuminCreatinRatio'),
    ('urine_albumin_creatinine_unit', 'value', 'urineAlbuminCreatinineUnit'),
    ('urine_albumin_creatinine_unit_alt', 'value', 'urinAlbuminCreatinineUnit'),
    ('dka', 'value', 'dka'),
    ('dka_frequency', 'value', 'dkaFrequency'),
    ('episodes_of_dka', 'value', 'episodesOfDKA'),
    ('hypoglycemia_frequency', 'value', 'hypoglycemiaFrequency'),
    ('hypoglycemia_severity', 'value', 'hypoglycemiaSeverity'),
    ('hypoglycemia_awareness', 'value', 'hypoglycemiaAwareness'),
    ('no_of_severe_hypoglycemia', 'value', 'noOfSevereHypoglycemia'),
    ('no_of_less_severe_hypoglycemia', 'value', 'noOfLessSevereHypoglycemia'),
    ('occurrence_of_severe_hypoglycemia', 'value', 'occurenceOfevereHypoglycemia'),
    ('current_dm_treatment', 'value', 'currentDmTreatment'),
    ('insulin_regimen', 'value', 'insulinRegimen'),
    ('type_of_long_acting_insulin', 'value', 'typeOfLongActingInsulin'),
    ('type_of_short_acting_insulin', 'value', 'typeOfShortActingInsulin'),
    ('daily_injections', 'value', 'dailyInjections'),
    ('total_daily_dose', 'value', 'totalDailyDose'),
    ('carb_counting', 'value', 'carbCounting'),
    ('home_adjustment_of_insulin', 'value', 'homeAdjustmentOfInsulin'),
    ('hba1c_value_percent', 'value', 'hbalcValuePercent'),
    ('hba1c_date', 'epoch', 'hba1cDate'),
    ('second_hba1c_value_percent', 'value', 'secondHba1cValuePercent'),
    ('second_hba1c_date', 'epoch', 'secondHba1cDate'),
    ('third_hba1c_value_percent', 'value', 'thirdHba1cValuePercent'),
    ('third_hba1c_date', 'epoch', 'thirdHba1cDate'),
    ('fourth_hba1c_value_percent', 'value', 'fourthHba1cValuePercent'),
    ('fourth_hba1c_date', 'epoch', 'fourthHba1cDate'),
    ('glucose_monitoring_method', 'value', 'glucoseMonitoringMethod'),
    ('smbg_frequency', 'value', 'smbgFrequency'),
    ('smbg_number_per_week', 'value', 'smbgNumberPerWeek'),
    ('smbg_number_per_month', 'value', 'smbgNumberPerMonth'),
    ('attending_school', 'value', 'attendingSchool'),
    ('attending_special_school', 'value', 'attendingSpecialSchool'),
    ('grade', 'value', 'grade'),
    ('appropriate_grade', 'value', 'appropriateGrade'),
    ('limiting_school', 'value', 'limitingSchool'),
    ('reason_for_no_school', 'value', 'reasonForNoSchool'),
    ('highest_level_of_education', 'value', 'highestLevelOfEducation'),
    ('education_program', 'value', 'educationProgram'),
    ('diabetes_coping_capabilities', 'value', 'diabetesCopingCapabilities'),
    ('donations_required', 'value', 'donationsRequired'),
    ('free_resources', 'slots', 'freeResources'),
    ('status', 'value', 'status'),
    ('deceased_date', 'epoch', 'deceasedDate'),
    ('cause_of_death', 'value', 'causeOfDeath'),
    ('patient_latest_picture', 'value', 'patientLatestPicture'),
    ('updated_by', 'value', 'updatedBy'),
    ('updated_from', 'value', 'updatedFrom'),
    ('updated_cause', 'value', 'updatedCause'),
    ('updated_at', 'epoch', 'updatedTime'),
    ('last_updated_at', 'epoch', 'lastUpdatedTime'),
    ('special_notes', 'value', 'specialNotes'),
    ('missing_fields', 'slots', 'missingFields'),
)


LATEST = (
    ('mongodb_latest_id', 'value', '_id'),
    ('patient_code', 'value', 'code'),
    ('national_id', 'value', 'nic'),
    ('first_name', 'value', 'firstName'),
    ('last_name', 'value', 'lastName'),
    ('gender', 'value', 'gender'),
    ('date_of_birth', 'epoch', 'dob'),
    ('age_at_diagnosis', 'value', 'ageAtDiagnosis'),
    ('education_level', 'value', 'educationLevel'),
    ('contact_number', 'value', 'contactNumber'),
    ('contact_number_2', 'value', 'contactNumber2'),
    ('address', 'value', 'address'),
    ('email', 'value', 'email'),
    ('record_created_at', 'epoch', 'createdTime'),
    ('followup_number', 'value', 'followUp'),
    ('followup_year', 'value', 'followupYear'),
    ('follow_up_time', 'epoch', 'followUpTime'),
    ('last_followup_at', 'epoch', 'lastFollowupAt'),
    ('baseline_incomplete', 'value', 'baselineIncomplete'),
    ('followup_incomplete', 'value', 'followupIncomplete'),
    ('diagnosis', 'value', 'diagnosis'),
    ('diagnosis_extra', 'value', 'diagnosisExtra'),
    ('family_history', 'value', 'familyHx'),
    ('pancreatic_diabetes_cause', 'value', 'pancreaticDiabetesCause'),
    ('mody_type', 'value', 'modyType'),
    ('mody_gene', 'value', 'modyGene'),
    ('c_peptide_done', 'value', 'cPeptideDone'),
    ('c_peptide_done_at', 'epoch', 'cPeptideDoneAt'),
    ('c_peptide_value', 'value', 'cPeptide'),
    ('c_peptide_unit', 'value', 'cPeptideUnit'),
    ('gad_done', 'value', 'gadDone'),
    ('gad_done_at', 'epoch', 'gadDoneAt'),
    ('gad_result', 'value', 'gad'),
    ('height', 'value', 'height'),
    ('weight', 'value', 'weight'),
    ('systolic_bp', 'value', 'systolicBP'),
    ('diastolic_bp', 'value', 'diastolicBP'),
    ('macrovascular_complications', 'slots', 'macrovascularComplications'),
    ('retinopathy', 'value', 'retinopathy'),
    ('neuropathy', 'value', 'neuropathy'),
    ('nephropathy', 'value', 'nephropathy'),
    ('no_nephropathy_features', 'value', 'noNephropathyFeatures'),
    ('diabetic_foot_disease', 'value', 'diabeticFootDisease'),
    ('other_diseases', 'slots', 'otherDiseases'),
    ('hypertension', 'value', 'hypertension'),
    ('hypertension_target_achieved', 'value', 'hypertensionTargetAchieved'),
    ('dyslipidemia', 'value', 'dyslipidemia'),
    ('dyslipidemic_target_achieved', 'value', 'dyslipidemicTargetAchieved'),
    ('smoking', 'value', 'smoking'),
    ('serum_creatinine', 'value', 'serumCreatinine'),
    ('serum_creatinine_unit', 'value', 'serumCreatinineUnit'),
    ('serum_creatinine_high', 'value', 'serumCreatinineHigh'),
    ('micro_albuminuria', 'value', 'microAlbuminurea'),
    ('macro_albuminuria', 'value', 'macroAlbumiurea'),
    ('urine_albumin_creatin_ratio', 'value', 'urineAlbuminCreatinRatio'),
    ('urine_albumin_creatinine_unit', 'value', 'urinAlbuminCreatinineUnit'),
    ('urine_albumin_creatinine_unit_alt', 'value', 'urineAlbuminCreatinineUnit'),
    ('dka', 'value', 'dka'),
    ('dka_frequency', 'value', 'dkaFrequency'),
    ('episodes_of_dka', 'value', 'episodesOfDKA'),
    ('hypoglycemia_frequency', 'value', 'hypoglycemiaFrequency'),
    ('hypoglycemia_severity', 'value', 'hypoglycemiaSeverity'),
    ('hypoglycemia_awareness', 'value', 'hypoglycemiaAwareness'),
    ('no_of_severe_hypoglycemia', 'value', 'noOfSevereHypoglycemia'),
    ('no_of_less_severe_hypoglycemia', 'value', 'noOfLessSevereHypoglycemia'),
    ('occurrence_of_severe_hypoglycemia', 'value', 'occurenceOfevereHypoglycemia'),
    ('frequency_of_less_severe_hypoglycemia', 'value', 'frequencyOfLessSevereHypoglycemia'),
    ('current_dm_treatment', 'value', 'currentDmTreatment'),
    ('insulin_regimen', 'value', 'insulinRegimen'),
    ('type_of_long_acting_insulin', 'value', 'typeOfLongActingInsulin'),
    ('type_of_short_acting_insulin', 'value', 'typeOfShortActingInsulin'),
    ('daily_injections', 'value', 'dailyInjections'),
    ('total_daily_dose', 'value', 'totalDailyDose'),
    ('carb_counting', 'value', 'carbCounting'),
    ('home_adjustment_of_insulin', 'value', 'homeAdjustmentOfInsulin'),
    ('hba1c_value_percent', 'value', 'hbalcValuePercent'),
    ('hba1c_date', 'epoch', 'hba1cDate'),
    ('second_hba1c_value_percent', 'value', 'secondHba1cValuePercent'),
    ('second_hba1c_date', 'epoch', 'secondHba1cDate'),
    ('third_hba1c_value_percent', 'value', 'thirdHba1cValuePercent'),
    ('third_hba1c_date', 'epoch', 'thirdHba1cDate'),
    ('fourth_hba1c_value_percent', 'value', 'fourthHba1cValuePercent'),
    ('fourth_hba1c_date', 'epoch', 'fourthHba1cDate'),
    ('glucose_monitoring_method', 'value', 'glucoseMonitoringMethod'),
    ('smbg_frequency', 'value', 'smbgFrequency'),
    ('smbg_number_per_week', 'value', 'smbgNumberPerWeek'),
    ('smbg_number_per_month', 'value', 'smbgNumberPerMonth'),
    ('attending_school', 'value', 'attendingSchool'),
    ('attending_special_school', 'value', 'attendingSpecialSchool'),
    ('grade', 'value', 'grade'),
    ('appropriate_grade', 'value', 'appropriateGrade'),
    ('limiting_school', 'value', 'limitingSchool'),
    ('reason_for_no_school', 'value', 'reasonForNoSchool'),
    ('highest_level_of_education', 'value', 'highestLevelOfEducation'),
    ('education_program', 'value', 'educationProgram'),
    ('diabetes_coping_capabilities', 'value', 'diabetesCopingCapabilities'),
    ('donations_required', 'value', 'donationsRequired'),
    ('free_resources', 'slots', 'freeResources'),
    ('status', 'value', 'status'),
    ('deceased_date', 'epoch', 'deceasedDate'),
    ('cause_of_death', 'value', 'causeOfDeath'),
    ('patient_latest_picture', 'value', 'patientLatestPicture'),
    ('owner', 'value', 'owner'),
    ('updated_by', 'value', 'updatedBy'),
    ('updated_from', 'value', 'updatedFrom'),
    ('updated_cause', 'value', 'updatedCause'),
    ('update_sequence', 'value', 'updateSequence'),
    ('updated_at', 'epoch', 'updatedTime'),
    ('last_updated_at', 'epoch', 'lastUpdatedTime'),
    ('special_notes', 'value', 'specialNotes'),
    ('missing_fields', 'slots', 'missingFields'),
)
